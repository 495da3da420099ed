"""SQL statements of the reports, for DuckDB over the same tables registered as views.

Each constant states, in plain SQL with row_number windows and joins, what one report returns.
The tests run the report in Spark and the SQL in DuckDB and compare the rows. The e-mail pattern
here is the plain one (DuckDB's RE2 engine is linear and has no look-behind).
"""

# White space trimmed around keys: Unicode White_Space plus U+001C..U+001F.
_WS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_EMAIL = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

_SHEET_KEYS = f"""
sk AS (
  SELECT entry_id, added_at,
         CASE WHEN regexp_replace(doi, '^{_WS}+|{_WS}+$', '', 'g') = '' THEN NULL
              ELSE lower(regexp_replace(doi, '^{_WS}+|{_WS}+$', '', 'g')) END AS key
  FROM doi_list)"""

_LATEST = """
lt AS (
  SELECT doi, lookup_id, looked_up_at, http_status, body FROM (
    SELECT *, row_number() OVER (PARTITION BY doi ORDER BY looked_up_at DESC, lookup_id DESC) AS rn
    FROM oa_metadata) WHERE rn = 1)"""


def _fields(src: str, name: str) -> str:
    return f"""
{name}_p AS (
  SELECT *, coalesce(json_valid(body), false) AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body END) = 'OBJECT' AS parsed
  FROM {src}),
{name} AS (
  SELECT *,
    CASE WHEN NOT parsed THEN NULL WHEN jt_pub IS NULL THEN 'missing' WHEN jt_pub = 'NULL' THEN 'null' ELSE 'present' END AS publisher_state,
    CASE WHEN jt_pub = 'VARCHAR' THEN pb->>'$.publisher' END AS publisher,
    CASE WHEN NOT parsed THEN NULL WHEN jt_loc IS NULL THEN 'missing' WHEN jt_loc = 'NULL' THEN 'null' ELSE 'present' END AS location_state,
    CASE WHEN jt_loc = 'OBJECT' AND json_type(pb, '$.best_oa_location.url_for_pdf') = 'VARCHAR' THEN pb->>'$.best_oa_location.url_for_pdf' END AS pdf_url,
    CASE WHEN jt_loc = 'OBJECT' AND json_type(pb, '$.best_oa_location.url') = 'VARCHAR' THEN pb->>'$.best_oa_location.url' END AS landing_url,
    coalesce(nullif(CASE WHEN jt_loc = 'OBJECT' AND json_type(pb, '$.best_oa_location.url_for_pdf') = 'VARCHAR' THEN pb->>'$.best_oa_location.url_for_pdf' END, ''),
             nullif(CASE WHEN jt_loc = 'OBJECT' AND json_type(pb, '$.best_oa_location.url') = 'VARCHAR' THEN pb->>'$.best_oa_location.url' END, '')) AS chosen_url
  FROM (SELECT *, json_type(pb, '$.publisher') AS jt_pub, json_type(pb, '$.best_oa_location') AS jt_loc
        FROM (SELECT *, CASE WHEN parsed THEN body END AS pb FROM {name}_p)))"""


_LINES = (
    _SHEET_KEYS
    + ","
    + _LATEST
    + ","
    + _fields("(SELECT * FROM lt WHERE http_status = 200)", "mf")
    + """,
lines AS (
  SELECT sk.entry_id, sk.key, mf.lookup_id, mf.body, mf.doi IS NOT NULL AS resolved, mf.parsed,
         mf.publisher_state, mf.publisher, mf.location_state, mf.pdf_url, mf.landing_url, mf.chosen_url,
         CASE WHEN mf.publisher_state = 'missing' THEN '' ELSE mf.publisher END AS pub
  FROM sk LEFT JOIN mf ON sk.key = mf.doi)"""
)

_FIRST_SUCCESS = """
fl AS (SELECT DISTINCT * FROM fetch_log),
a1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doi, url ORDER BY started_at, fetch_id) AS rn
                       FROM fl WHERE attempt = 1) WHERE rn = 1),
a2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doi, url ORDER BY started_at, fetch_id) AS rn
                       FROM fl WHERE attempt = 2) WHERE rn = 1),
pairs AS (SELECT DISTINCT doi, url FROM fl),
fs AS (
  SELECT p.doi, p.url, a1.fetch_id AS first_fetch_id,
         a1.fetch_id IS NOT NULL AND coalesce(a1.status IS NULL AND starts_with(a1.error, 'certificate_verify_failed'), false) AS used_retry,
         CASE WHEN a1.fetch_id IS NOT NULL AND coalesce(a1.status IS NULL AND starts_with(a1.error, 'certificate_verify_failed'), false)
              THEN a2.fetch_id END AS retry_fetch_id,
         CASE WHEN a1.status IS NOT NULL THEN a1.fetch_id
              WHEN a1.fetch_id IS NOT NULL AND coalesce(a1.status IS NULL AND starts_with(a1.error, 'certificate_verify_failed'), false)
                   AND a2.status IS NOT NULL THEN a2.fetch_id END AS deciding_fetch_id,
         a2.status AS r_status, a2.content_type AS r_content_type, a2.error AS r_error
  FROM pairs p LEFT JOIN a1 ON p.doi = a1.doi AND p.url = a1.url LEFT JOIN a2 ON p.doi = a2.doi AND p.url = a2.url)"""

_HOST = r"""CASE WHEN {u} IS NULL THEN NULL ELSE nullif(lower(CASE WHEN starts_with(regexp_replace(regexp_extract({u}, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', ''), '[')
     THEN regexp_extract(regexp_replace(regexp_extract({u}, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', ''), '^\[([^\]]*)\]', 1)
     ELSE regexp_extract(regexp_replace(regexp_extract({u}, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', ''), '^([^:]*)', 1) END), '') END"""


def _host(u: str) -> str:
    return _HOST.replace("{u}", u)


def _word(status: str, ct: str) -> str:
    return f"""CASE WHEN {status} IS NULL THEN 'no_response'
     WHEN {status} = 200 AND contains(coalesce({ct}, ''), 'pdf') THEN 'pdf'
     WHEN {status} = 404 THEN 'not_found' WHEN {status} = 200 THEN 'not_pdf' ELSE 'bad_status' END"""


_CLASSIFY = f"""
cr AS (
  SELECT fetch_id, doi, attempt, url, final_url, status, content_type, started_at, downloaded_at, processed_at,
         {_word('status', 'content_type')} AS word,
         CASE WHEN {_word('status', 'content_type')} IN ('not_found', 'no_response') THEN NULL ELSE {_host('final_url')} END AS host
  FROM (SELECT DISTINCT * FROM fetch_log))"""

_PAGES = f"""
pp AS (SELECT DISTINCT * FROM pdf_pages),
em AS (
  SELECT fetch_id, page_no, unnest(m) AS email, generate_subscripts(m, 1) AS match_no
  FROM (SELECT fetch_id, page_no, regexp_extract_all(coalesce(text, ''), '{_EMAIL}') AS m FROM pp)),
mc AS (SELECT fetch_id, count(*) AS n FROM em GROUP BY fetch_id),
pf AS (SELECT fetch_id, min(page_no) AS first_failed_page FROM pp WHERE error IS NOT NULL GROUP BY fetch_id)"""

_ITEMS = (
    "WITH"
    + _LINES
    + ","
    + _FIRST_SUCCESS
    + ","
    + _CLASSIFY
    + ","
    + _PAGES
    + """,
it AS (
  SELECT l.entry_id, l.key, l.pub AS publisher, l.publisher AS metadata_publisher, fs.deciding_fetch_id, coalesce(fs.used_retry, false) AS used_retry,
         d.word, d.host, d.started_at, pf.first_failed_page,
         CASE WHEN NOT l.resolved THEN 'key_not_found'
              WHEN NOT l.parsed OR l.pub IS NULL THEN 'processing_failed'
              WHEN contains(l.pub, 'Elsevier') THEN 'publisher_excluded'
              WHEN l.chosen_url IS NULL THEN 'no_url'
              WHEN fs.first_fetch_id IS NULL THEN 'processing_failed'
              WHEN fs.used_retry AND fs.deciding_fetch_id IS NULL THEN 'retry_failed'
              WHEN fs.deciding_fetch_id IS NULL THEN 'processing_failed'
              WHEN d.word = 'pdf' AND pf.first_failed_page IS NOT NULL THEN 'processing_failed'
              WHEN d.word = 'pdf' AND fs.used_retry THEN 'pdf_retry_ok'
              WHEN d.word = 'pdf' THEN 'pdf_ok'
              ELSE d.word END AS status,
         (epoch_us(d.downloaded_at) - epoch_us(d.started_at)) / 1e6 AS download_s,
         (epoch_us(d.processed_at) - epoch_us(d.downloaded_at)) / 1e6 AS processing_s,
         (epoch_us(d.processed_at) - epoch_us(d.started_at)) / 1e6 AS total_s,
         coalesce(mc.n, 0) AS doc_emails
  FROM lines l
  LEFT JOIN fs ON l.key = fs.doi AND l.chosen_url = fs.url
  LEFT JOIN cr d ON d.fetch_id = fs.deciding_fetch_id
  LEFT JOIN pf ON pf.fetch_id = fs.deciding_fetch_id
  LEFT JOIN mc ON mc.fetch_id = fs.deciding_fetch_id),
io AS (
  SELECT *, CASE WHEN status IN ('pdf_ok', 'pdf_retry_ok') THEN doc_emails ELSE 0 END AS n_emails FROM it),
ct AS (
  SELECT io.entry_id, io.key, em.email, CASE WHEN io.used_retry THEN 'pdf fallback' ELSE 'pdf normal' END AS origin,
         em.fetch_id, em.page_no, em.match_no, io.publisher, io.metadata_publisher
  FROM io JOIN em ON em.fetch_id = io.deciding_fetch_id
  WHERE io.status IN ('pdf_ok', 'pdf_retry_ok'))
"""
)

SHEET_KEYS_SQL = "WITH" + _SHEET_KEYS + "\nSELECT entry_id, key FROM sk"

ORDINAL_KEYS_SQL = "WITH" + _SHEET_KEYS + "\nSELECT entry_id, row_number() OVER (ORDER BY entry_id) AS ordinal, key FROM sk"

ORDINAL_LABEL_SQL = (
    "WITH" + _SHEET_KEYS + "\nSELECT entry_id, ordinal, CAST(ordinal AS VARCHAR) || '° doi' AS label FROM "
    "(SELECT entry_id, row_number() OVER (ORDER BY entry_id) AS ordinal FROM sk)"
)

FIRST_N_KEYS_SQL = (
    "WITH" + _SHEET_KEYS + "\nSELECT * FROM (SELECT entry_id, row_number() OVER (ORDER BY entry_id) AS ordinal, key FROM sk) "
    "WHERE ordinal <= 20"
)

SEEDED_SHUFFLE_SQL = (
    "WITH" + _SHEET_KEYS + "\nSELECT entry_id, key, row_number() OVER (ORDER BY md5('42|' || coalesce(key, '')), entry_id) AS position FROM sk"
)

KEY_SHEET_VALIDATION_SQL = (
    "WITH"
    + _SHEET_KEYS
    + """
SELECT entry_id, key,
  CASE WHEN key IS NULL THEN 'null_key'
       WHEN NOT regexp_full_match(key, '10\\.[0-9]{4,}/[^\\t\\n\\x{0b}\\x{0c}\\r \\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+') THEN 'not_doi'
       WHEN entry_id > min(entry_id) OVER (PARTITION BY key) THEN 'repeated'
       ELSE 'ok' END AS "check"
FROM sk"""
)

LOOKUP_URL_SQL = (
    "WITH" + _SHEET_KEYS + "\nSELECT entry_id, 'https://api.unpaywall.org/v2/' || key || '?email=' || 'contact@example.org' AS url "
    "FROM sk WHERE key IS NOT NULL"
)

LATEST_METADATA_SQL = "WITH" + _LATEST + "\nSELECT * FROM lt"

METADATA_FIELDS_SQL = (
    "WITH" + _LATEST + "," + _fields("(SELECT * FROM lt WHERE http_status = 200)", "mf")
    + "\nSELECT doi, parsed, publisher_state, publisher, location_state, pdf_url, landing_url, chosen_url FROM mf"
)

RESOLVE_KEYS_SQL = "WITH" + _LINES + "\nSELECT entry_id, key, lookup_id, body FROM lines WHERE resolved"

MISSED_KEYS_SQL = (
    "WITH" + _SHEET_KEYS + "," + _LATEST
    + """
SELECT sk.entry_id, sk.key,
  CASE WHEN sk.key IS NULL THEN 'no_key' WHEN lt.doi IS NULL THEN 'never_looked_up' ELSE 'not_found' END AS reason
FROM sk LEFT JOIN lt ON sk.key = lt.doi
WHERE sk.key IS NULL OR lt.doi IS NULL OR lt.http_status <> 200"""
)

ATTEMPTED_COUNT_SQL = (
    "WITH" + _LINES + "\nSELECT (SELECT count(*) FROM doi_list) AS all_lines, (SELECT count(*) FROM lines WHERE resolved) AS resolved_lines"
)

FIRST_N_RESOLVED_SQL = (
    "WITH" + _LINES + "\nSELECT * FROM (SELECT entry_id, row_number() OVER (ORDER BY entry_id) AS ordinal, key FROM lines WHERE resolved) "
    "WHERE ordinal <= 50"
)

EXCLUDE_PUBLISHER_SQL = (
    "WITH" + _LINES + "\nSELECT entry_id, key, pub AS publisher FROM lines WHERE resolved AND parsed AND pub IS NOT NULL "
    "AND NOT contains(pub, 'Elsevier')"
)

USABLE_ITEMS_SQL = (
    "WITH" + _LINES + "\nSELECT entry_id, key, chosen_url FROM lines WHERE resolved AND parsed AND pub IS NOT NULL "
    "AND NOT contains(pub, 'Elsevier') AND chosen_url IS NOT NULL"
)

ROUTE_ITEMS_SQL = (
    "WITH" + _LINES
    + """
SELECT entry_id, key,
  CASE WHEN NOT parsed OR pub IS NULL THEN NULL WHEN contains(pub, 'Elsevier') THEN 'page_residential'
       WHEN chosen_url IS NOT NULL THEN 'document' ELSE 'none' END AS branch
FROM lines WHERE resolved"""
)

ERROR_ISOLATION_SQL = (
    "WITH" + _LINES
    + """
SELECT entry_id, key,
  CASE WHEN NOT parsed THEN 'not_json' WHEN publisher_state = 'null' THEN 'publisher_null'
       WHEN location_state = 'present' AND json_type(body, '$.best_oa_location') <> 'OBJECT' THEN 'location_not_object'
       ELSE 'ok' END AS "check"
FROM lines WHERE resolved"""
)

PUBLISHER_EXCLUSION_REPORT_SQL = (
    "WITH" + _LINES
    + """
SELECT pub AS publisher, count(*) AS lines, contains(pub, 'Elsevier') AS excluded, count(chosen_url) AS with_url
FROM lines WHERE resolved AND parsed GROUP BY pub"""
)

METADATA_CHANGES_SQL = (
    "WITH" + _fields("oa_metadata", "am")
    + """,
o AS (SELECT doi, http_status, CASE WHEN http_status = 200 THEN chosen_url END AS url,
             row_number() OVER (PARTITION BY doi ORDER BY looked_up_at DESC, lookup_id DESC) AS rn FROM am)
SELECT a.doi, b.http_status AS before_status, a.http_status AS after_status, b.url AS before_url, a.url AS after_url
FROM o a JOIN o b ON a.doi = b.doi AND a.rn = 1 AND b.rn = 2
WHERE a.http_status IS DISTINCT FROM b.http_status OR a.url IS DISTINCT FROM b.url"""
)

METADATA_SNAPSHOT_INGEST_SQL = (
    "WITH" + _LATEST + "," + _fields("(SELECT * FROM lt WHERE http_status = 200)", "mf")
    + """
SELECT doi, looked_up_at, CASE WHEN publisher_state = 'missing' THEN '' ELSE publisher END AS publisher,
       pdf_url, landing_url, chosen_url FROM mf WHERE parsed"""
)

URL_PARTS_SQL = f"""
SELECT fetch_id,
  nullif(lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1)), '') AS scheme,
  {_host('url')} AS host,
  CASE WHEN TRY_CAST(nullif(regexp_extract(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', ''), '^(?:\\[[^\\]]*\\]|[^:\\[]*):([0-9]+)$', 1), '') AS INTEGER) <= 65535
       THEN TRY_CAST(nullif(regexp_extract(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', ''), '^(?:\\[[^\\]]*\\]|[^:\\[]*):([0-9]+)$', 1), '') AS INTEGER) END AS port,
  coalesce(CASE WHEN TRY_CAST(nullif(regexp_extract(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', ''), '^(?:\\[[^\\]]*\\]|[^:\\[]*):([0-9]+)$', 1), '') AS INTEGER) <= 65535
       THEN TRY_CAST(nullif(regexp_extract(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '^.*@', ''), '^(?:\\[[^\\]]*\\]|[^:\\[]*):([0-9]+)$', 1), '') AS INTEGER) END,
           CASE WHEN lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1)) = 'https' THEN 443 ELSE 80 END) AS effective_port,
  {_host('final_url')} AS final_host
FROM (SELECT DISTINCT fetch_id, url, final_url FROM fetch_log)"""

CLASSIFY_RESPONSE_SQL = "WITH" + _CLASSIFY + "\nSELECT fetch_id, doi, attempt, word, host FROM cr"

PDF_RESPONSES_SQL = "WITH" + _CLASSIFY + "\nSELECT fetch_id, doi, attempt, url FROM cr WHERE word = 'pdf'"

FIRST_SUCCESS_SQL = (
    "WITH" + _FIRST_SUCCESS + "\nSELECT doi, url, first_fetch_id, used_retry, retry_fetch_id, deciding_fetch_id FROM fs"
)

RETRY_OUTCOMES_SQL = (
    "WITH" + _FIRST_SUCCESS
    + f"""
SELECT doi, url,
  CASE WHEN retry_fetch_id IS NULL THEN 'retry_missing' WHEN r_status IS NULL THEN 'retry_failed'
       ELSE {_word('r_status', 'r_content_type')} END AS outcome,
  r_error AS retry_error
FROM fs WHERE used_retry"""
)

RETRY_EFFECTIVENESS_SQL = (
    "WITH" + _FIRST_SUCCESS
    + f""",
ro AS (SELECT {_host('url')} AS host,
  CASE WHEN retry_fetch_id IS NULL THEN 'retry_missing' WHEN r_status IS NULL THEN 'retry_failed'
       ELSE {_word('r_status', 'r_content_type')} END AS outcome FROM fs WHERE used_retry)
SELECT host, count(*) AS cert_failures, count(*) FILTER (WHERE outcome = 'retry_missing') AS missing,
       count(*) FILTER (WHERE outcome = 'retry_failed') AS failed, count(*) FILTER (WHERE outcome = 'pdf') AS pdf,
       count(*) FILTER (WHERE outcome NOT IN ('retry_missing', 'retry_failed', 'pdf')) AS other
FROM ro GROUP BY host"""
)

ATTACH_RESPONSE_SQL = (
    "WITH" + _LINES + "," + _FIRST_SUCCESS
    + """
SELECT l.entry_id, a1.fetch_id, a1.status, a1.content_type, a1.error
FROM lines l LEFT JOIN a1 ON a1.doi = l.key AND a1.url = l.chosen_url
WHERE l.resolved AND l.parsed AND l.pub IS NOT NULL AND NOT contains(l.pub, 'Elsevier') AND l.chosen_url IS NOT NULL"""
)

HOST_FETCH_QUALITY_SQL = (
    "WITH" + _CLASSIFY
    + f"""
SELECT {_host('url')} AS host, count(*) AS fetches, count(*) FILTER (WHERE word = 'pdf') AS pdf,
       count(*) FILTER (WHERE word = 'not_pdf') AS not_pdf, count(*) FILTER (WHERE word = 'not_found') AS not_found,
       count(*) FILTER (WHERE word = 'bad_status') AS bad_status, count(*) FILTER (WHERE word = 'no_response') AS no_response
FROM cr WHERE attempt = 1 GROUP BY 1"""
)

HOST_REDIRECTS_SQL = f"""
SELECT {_host('url')} AS host, {_host('final_url')} AS final_host, count(*) AS fetches
FROM (SELECT DISTINCT fetch_id, url, final_url FROM fetch_log WHERE final_url IS NOT NULL) GROUP BY 1, 2"""

STAGE_ELAPSED_SQL = """
SELECT doi, count(DISTINCT fetch_id) AS attempts, min(started_at) AS first_start,
       max(coalesce(processed_at, downloaded_at, started_at)) AS last_end,
       (epoch_us(max(coalesce(processed_at, downloaded_at, started_at))) - epoch_us(min(started_at))) / 1e6 AS span_s
FROM fetch_log GROUP BY doi"""

RUN_CLOCK_SQL = """
SELECT span_s, printf('%02d:%02d:%02d', (s % 86400) // 3600, (s % 3600) // 60, s % 60) AS clock
FROM (SELECT span_s, CAST(floor(span_s) AS BIGINT) AS s FROM (
  SELECT (epoch_us(max(greatest(coalesce(processed_at, started_at), coalesce(downloaded_at, started_at), started_at)))
          - epoch_us(min(started_at))) / 1e6 AS span_s FROM fetch_log))"""

HOST_FETCH_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT fetch_id, {_host('url')} AS host, started_at FROM fetch_log),
g AS (SELECT *, lag(started_at) OVER (PARTITION BY host ORDER BY started_at, fetch_id) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(started_at) - epoch_us(prev) > 600000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY host ORDER BY started_at, fetch_id ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT host, min(started_at) AS session_start, max(started_at) AS session_end, count(DISTINCT fetch_id) AS attempts
FROM s GROUP BY host, sn"""

DOCUMENT_PAGES_SQL = """
WITH pp AS (SELECT DISTINCT * FROM pdf_pages)
SELECT fetch_id, page_no, coalesce(text, '') AS text, error IS NOT NULL AS failed,
       count(*) OVER (PARTITION BY fetch_id) AS n_pages
FROM pp"""

EXTRACT_EMAILS_SQL = "WITH" + _PAGES + "\nSELECT fetch_id, page_no, match_no, email FROM em"

MATCH_COUNTS_SQL = (
    "WITH" + _CLASSIFY + "," + _PAGES
    + "\nSELECT cr.fetch_id, coalesce(mc.n, 0) AS n_emails FROM cr LEFT JOIN mc ON mc.fetch_id = cr.fetch_id WHERE cr.word = 'pdf'"
)

PAGE_ERROR_DROP_SQL = """
SELECT DISTINCT fetch_id, page_no FROM pdf_pages
WHERE fetch_id NOT IN (SELECT fetch_id FROM pdf_pages WHERE error IS NOT NULL)"""

PAGE_ERROR_PARTIAL_SQL = """
WITH b AS (SELECT fetch_id, min(page_no) AS bad FROM pdf_pages WHERE error IS NOT NULL GROUP BY fetch_id)
SELECT DISTINCT p.fetch_id, p.page_no FROM pdf_pages p LEFT JOIN b ON b.fetch_id = p.fetch_id
WHERE b.bad IS NULL OR p.page_no < b.bad"""

HTML_EMAILS_SQL = f"""
SELECT capture_id, match_no, email FROM (
  SELECT capture_id, unnest(m) AS email, generate_subscripts(m, 1) AS match_no
  FROM (SELECT capture_id, regexp_extract_all(html, '{_EMAIL}') AS m FROM landing_pages WHERE html IS NOT NULL))"""

ITEM_OUTCOMES_SQL = _ITEMS + "SELECT entry_id, key, status, n_emails, host, download_s, processing_s, total_s FROM io"

CONTACT_EXTRACTION_BATCH_SQL = _ITEMS + "SELECT entry_id, key, email, origin, fetch_id, page_no, match_no FROM ct"

OUTCOME_ROLLUP_SQL = _ITEMS + """
SELECT 0 AS level, status, host, count(*) AS lines, sum(n_emails) AS emails FROM io GROUP BY status, host
UNION ALL SELECT 1, status, NULL, count(*), sum(n_emails) FROM io GROUP BY status
UNION ALL SELECT 2, NULL, NULL, count(*), sum(n_emails) FROM io"""

DAILY_OUTCOME_COUNTS_SQL = _ITEMS + """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, status, count(*) AS lines, sum(n_emails) AS emails
FROM io WHERE deciding_fetch_id IS NOT NULL GROUP BY 1, 2"""

SLOWEST_ITEMS_SQL = _ITEMS + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY total_s DESC, entry_id) AS rank, entry_id, key, host, total_s
               FROM io WHERE total_s IS NOT NULL) WHERE rank <= 50"""

DOCUMENTS_WITHOUT_CONTACTS_SQL = _ITEMS + """
SELECT io.entry_id, io.key, io.deciding_fetch_id AS fetch_id,
       (SELECT count(*) FROM pp WHERE pp.fetch_id = io.deciding_fetch_id) AS n_pages,
       (SELECT count(*) FROM pp WHERE pp.fetch_id = io.deciding_fetch_id AND coalesce(pp.text, '') = '') AS empty_pages
FROM io WHERE status IN ('pdf_ok', 'pdf_retry_ok') AND n_emails = 0"""

CONTACTS_PER_PUBLISHER_SQL = _ITEMS + """
SELECT publisher, count(*) AS lines, count(*) FILTER (WHERE n_emails > 0) AS with_contacts, sum(n_emails) AS contact_rows
FROM io WHERE status <> 'key_not_found' GROUP BY publisher"""

DISTINCT_CONTACTS_SQL = _ITEMS + """
SELECT lower(email) AS address, count(DISTINCT key) AS n_keys, count(*) AS n_rows, min(entry_id) AS first_entry_id
FROM ct GROUP BY 1"""

MASKED_CONTACTS_SQL = _ITEMS + """
SELECT entry_id, page_no, match_no, sha256(lower(email)) AS email_hash, lower(split_part(email, '@', -1)) AS domain, origin
FROM ct"""

CONTACTS_BY_DOMAIN_SQL = _ITEMS + """
SELECT lower(split_part(email, '@', -1)) AS domain, count(*) AS n_rows, count(DISTINCT lower(email)) AS n_addresses,
       count(DISTINCT key) AS n_keys
FROM ct GROUP BY 1"""

TOP_EMAIL_DOMAINS_SQL = _ITEMS + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY n_addresses DESC, domain) AS rank, domain, n_addresses FROM (
  SELECT lower(split_part(email, '@', -1)) AS domain, count(DISTINCT lower(email)) AS n_addresses FROM ct GROUP BY 1))
WHERE rank <= 20"""

OUTPUT_ORDER_SQL = _ITEMS + """
SELECT row_number() OVER (ORDER BY entry_id, page_no, match_no) AS row_no, entry_id, page_no, match_no, email FROM ct"""

REVIEW_SAMPLE_SQL = _ITEMS + """
SELECT metadata_publisher AS publisher, entry_id, page_no, match_no, email FROM (
  SELECT *, row_number() OVER (PARTITION BY metadata_publisher
            ORDER BY md5('42|' || entry_id || '|' || page_no || '|' || match_no), entry_id, page_no, match_no) AS rn FROM ct)
WHERE rn <= 5"""

SHUFFLED_CAPPED_RUN_SQL = _ITEMS + """,
cap AS (SELECT entry_id FROM (SELECT entry_id, row_number() OVER (ORDER BY md5('42|' || coalesce(key, '')), entry_id) AS position
                               FROM sk) WHERE position <= 50)
SELECT entry_id, key, email, origin, fetch_id, page_no, match_no FROM ct WHERE entry_id IN (SELECT entry_id FROM cap)"""

RESOLVED_CAP_RUN_SQL = _ITEMS + """,
cap AS (SELECT * FROM (SELECT entry_id, row_number() OVER (ORDER BY entry_id) AS ordinal FROM lines WHERE resolved) WHERE ordinal <= 50),
part AS (
  SELECT io.entry_id, em.email, CASE WHEN io.used_retry THEN 'pdf fallback' ELSE 'pdf normal' END AS origin, em.page_no, em.match_no
  FROM io JOIN em ON em.fetch_id = io.deciding_fetch_id
  WHERE (io.status IN ('pdf_ok', 'pdf_retry_ok') OR (io.word = 'pdf' AND io.first_failed_page IS NOT NULL AND io.status = 'processing_failed'))
    AND (io.first_failed_page IS NULL OR em.page_no < io.first_failed_page))
SELECT part.entry_id, CAST(cap.ordinal AS VARCHAR) || '° doi' AS item, email, origin, page_no, match_no
FROM part JOIN cap ON cap.entry_id = part.entry_id"""

HOST_INTERLEAVE_SQL = (
    "WITH" + _LINES
    + f""",
u AS (SELECT entry_id, {_host('chosen_url')} AS host, md5('42|' || coalesce(key, '')) AS h
      FROM lines WHERE resolved AND parsed AND pub IS NOT NULL AND NOT contains(pub, 'Elsevier') AND chosen_url IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY h, entry_id) AS round FROM u)
SELECT entry_id, host, round, row_number() OVER (ORDER BY round, h, entry_id) AS position FROM r"""
)

SHUFFLE_HOST_SPREAD_SQL = (
    "WITH" + _LINES
    + f""",
u AS (SELECT entry_id, {_host('chosen_url')} AS host, md5('42|' || coalesce(key, '')) AS h
      FROM lines WHERE resolved AND parsed AND pub IS NOT NULL AND NOT contains(pub, 'Elsevier') AND chosen_url IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY h, entry_id) AS round FROM u),
o AS (SELECT 'sheet' AS ord, host, row_number() OVER (ORDER BY entry_id) AS position FROM u
      UNION ALL SELECT 'seeded', host, row_number() OVER (ORDER BY h, entry_id) FROM u
      UNION ALL SELECT 'interleave', host, row_number() OVER (ORDER BY round, h, entry_id) FROM r),
ords(ord) AS (VALUES ('sheet'), ('seeded'), ('interleave')),
n AS (SELECT ords.ord, count(o.position) AS items FROM ords LEFT JOIN o ON o.ord = ords.ord GROUP BY ords.ord),
p AS (SELECT a.ord, count(*) AS pairs, count(*) FILTER (WHERE a.host = b.host) AS same
      FROM o a JOIN o b ON b.ord = a.ord AND b.position = a.position + 1 GROUP BY a.ord),
hc AS (SELECT host, count(*) AS c FROM u WHERE host IS NOT NULL GROUP BY host),
hs AS (SELECT coalesce(sum(c * (c - 1)), 0)::DOUBLE AS s, coalesce(max(c), 0) AS m FROM hc)
SELECT n.ord AS "order", n.items, coalesce(p.pairs, 0) AS pairs, coalesce(p.same, 0) AS same_host_pairs,
       CASE WHEN coalesce(p.pairs, 0) > 0 THEN p.same / p.pairs END AS share,
       CASE WHEN n.items > 1 THEN hs.s / (n.items * (n.items - 1)) END AS random_share,
       greatest(0, 2 * hs.m - n.items - 1) AS fewest_same_host_pairs
FROM n LEFT JOIN p ON p.ord = n.ord, hs"""
)

FIRST_CONTACT_PAGE_SQL = _ITEMS + """,
docs AS (SELECT DISTINCT deciding_fetch_id AS fetch_id FROM io WHERE status IN ('pdf_ok', 'pdf_retry_ok')),
fm AS (SELECT fetch_id, min(page_no) AS p FROM em GROUP BY fetch_id),
dp AS (SELECT pg.fetch_id, count(*) AS first_page
       FROM (SELECT DISTINCT fetch_id, page_no FROM pp) pg JOIN fm ON fm.fetch_id = pg.fetch_id
       WHERE pg.page_no <= fm.p GROUP BY pg.fetch_id),
g AS (SELECT dp.first_page, count(*) AS documents FROM docs LEFT JOIN dp ON dp.fetch_id = docs.fetch_id GROUP BY dp.first_page)
SELECT first_page, documents, documents / sum(documents) OVER () AS share,
       sum(documents) OVER (ORDER BY first_page NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(documents) OVER () AS cumulative_share
FROM g"""

SUSPICIOUS_ADDRESSES_SQL = _ITEMS + """,
a AS (SELECT lower(email) AS address, count(*) AS n_rows, count(DISTINCT key) AS n_keys FROM ct GROUP BY lower(email)),
s AS (SELECT *, split_part(address, '@', 1) AS lp, split_part(address, '@', 2) AS dm FROM a),
f AS (
  SELECT address, n_rows, n_keys, list_filter([
    CASE WHEN lower(regexp_extract(dm, '[^.]*$')) IN ('png', 'jpg', 'jpeg', 'gif', 'svg', 'webp', 'bmp', 'ico', 'tif', 'tiff', 'pdf', 'css', 'js')
         THEN 'file_name' END,
    CASE WHEN contains(address, '..') THEN 'dot_run' END,
    CASE WHEN starts_with(lp, '.') OR ends_with(lp, '.') THEN 'edge_dot' END,
    CASE WHEN regexp_matches(dm, '(^|\\.)-|-(\\.|$)') THEN 'hyphen_label' END,
    CASE WHEN length(lp) > 64 THEN 'long_local' END,
    CASE WHEN length(dm) > 253 THEN 'long_domain' END], lambda x: x IS NOT NULL) AS checks
  FROM s)
SELECT address, checks, n_rows, n_keys FROM f WHERE len(checks) > 0"""

YIELD_BY_YEAR_SQL = _ITEMS + """
SELECT d.year, count(*) AS lines, count(*) FILTER (WHERE io.status <> 'key_not_found') AS resolved,
       count(*) FILTER (WHERE io.status IN ('pdf_ok', 'pdf_retry_ok')) AS pdf_lines,
       count(*) FILTER (WHERE io.n_emails > 0) AS with_contacts, sum(io.n_emails) AS contact_rows
FROM io JOIN doi_list d ON d.entry_id = io.entry_id GROUP BY d.year"""

REFETCH_CANDIDATES_SQL = _ITEMS + """,
arr AS (
  SELECT lookup_id, json_extract(body, '$.oa_locations[*]') AS locs FROM oa_metadata
  WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.oa_locations') = 'ARRAY'),
loc AS (SELECT lookup_id, generate_subscripts(locs, 1) AS candidate_no, unnest(locs) AS e FROM arr),
cand AS (
  SELECT lookup_id, candidate_no,
    coalesce(nullif(CASE WHEN json_type(e, '$.url_for_pdf') = 'VARCHAR' THEN e->>'$.url_for_pdf' END, ''),
             nullif(CASE WHEN json_type(e, '$.url') = 'VARCHAR' THEN e->>'$.url' END, '')) AS candidate_url,
    CASE WHEN json_type(e, '$.host_type') = 'VARCHAR' THEN e->>'$.host_type' END AS host_type
  FROM loc)
SELECT io.entry_id, io.key, io.status, cand.candidate_no, cand.candidate_url, cand.host_type
FROM io JOIN lines l ON l.entry_id = io.entry_id JOIN cand ON cand.lookup_id = l.lookup_id
WHERE io.publisher IS NOT NULL AND l.chosen_url IS NOT NULL
  AND io.status NOT IN ('key_not_found', 'publisher_excluded', 'no_url', 'pdf_ok', 'pdf_retry_ok')
  AND cand.candidate_url IS NOT NULL AND cand.candidate_url <> l.chosen_url"""

WRITE_CONTACTS_PARQUET_SQL = CONTACT_EXTRACTION_BATCH_SQL

CONTACT_EXTRACTION_JOB_SQL = CONTACT_EXTRACTION_BATCH_SQL

KEY_SHEET_VALIDATION_JOB_SQL = KEY_SHEET_VALIDATION_SQL

ELAPSED_TEXT_SQL = _ITEMS + """
SELECT entry_id,
  CASE WHEN download_s IS NULL THEN 'Não baixou' ELSE printf('%.2fs', round(CAST(CAST(download_s AS VARCHAR) AS DECIMAL(38, 12)), 2)) END AS download_text,
  CASE WHEN processing_s IS NULL THEN 'Não processou' ELSE printf('%.2fs', round(CAST(CAST(processing_s AS VARCHAR) AS DECIMAL(38, 12)), 2)) END AS processing_text,
  CASE WHEN total_s IS NULL THEN 'Não processou' ELSE printf('%.2fs', round(CAST(CAST(total_s AS VARCHAR) AS DECIMAL(38, 12)), 2)) END AS total_text
FROM io"""

_STREAM_ITEMS = (
    "WITH" + _LINES + "," + _FIRST_SUCCESS + "," + _CLASSIFY
    + f""",
si AS (
  SELECT l.entry_id, l.key, fs.deciding_fetch_id AS fetch_id, CASE WHEN fs.used_retry THEN 'pdf fallback' ELSE 'pdf normal' END AS origin
  FROM lines l JOIN fs ON l.key = fs.doi AND l.chosen_url = fs.url JOIN cr d ON d.fetch_id = fs.deciding_fetch_id
  WHERE l.resolved AND l.parsed AND l.pub IS NOT NULL AND NOT contains(l.pub, 'Elsevier') AND d.word = 'pdf'),
sp AS (SELECT DISTINCT * FROM pdf_pages WHERE error IS NULL),
sm AS (
  SELECT fetch_id, page_no, extracted_at, unnest(m) AS email, generate_subscripts(m, 1) AS match_no
  FROM (SELECT fetch_id, page_no, extracted_at, regexp_extract_all(coalesce(text, ''), '{_EMAIL}') AS m FROM sp))
"""
)

CONTACT_EXTRACTION_STREAM_SQL = _STREAM_ITEMS + """
SELECT si.entry_id, si.key, sm.email, si.origin, sm.fetch_id, sm.page_no, sm.match_no FROM sm JOIN si ON si.fetch_id = sm.fetch_id"""

STREAM_DEDUP_CONTACTS_SQL = _STREAM_ITEMS + """
SELECT si.key, lower(sm.email) AS address, min(sm.extracted_at) AS first_seen
FROM sm JOIN si ON si.fetch_id = sm.fetch_id GROUP BY 1, 2"""

WINDOWED_FETCH_COUNTS_SQL = "WITH" + _CLASSIFY + """
SELECT time_bucket(INTERVAL 1 HOUR, started_at) AS window_start, word, count(*) AS attempts FROM cr GROUP BY 1, 2"""

INCREMENTAL_CONTACTS_MERGE_SQL = CONTACT_EXTRACTION_BATCH_SQL

OUTCOME_LOG_SQL = _ITEMS + """
SELECT io.entry_id, o.ordinal,
  CASE io.status WHEN 'key_not_found' THEN 'Página vazia para DOI ' || io.key
    WHEN 'publisher_excluded' THEN '[DOI ' || o.ordinal || '] | Elsevier | DOI: ' || io.key
  ELSE '[DOI ' || o.ordinal || '] | Status: ' ||
  CASE io.status WHEN 'pdf_ok' THEN 'pdf normal' WHEN 'pdf_retry_ok' THEN 'pdf fallback' WHEN 'not_found' THEN 'página vazia'
    WHEN 'not_pdf' THEN 'não é pdf' WHEN 'bad_status' THEN 'inválido' WHEN 'retry_failed' THEN 'fallback falhou'
    WHEN 'processing_failed' THEN 'processamento falhou' ELSE io.status END ||
  ' | Emails encontrados: ' || io.n_emails || ' | Host: ' || coalesce(io.host, 'None') ||
  ' | Download: ' || CASE WHEN download_s IS NULL THEN 'Não baixou' ELSE printf('%.2fs', round(CAST(CAST(download_s AS VARCHAR) AS DECIMAL(38, 12)), 2)) END ||
  ' | Processamento: ' || CASE WHEN processing_s IS NULL THEN 'Não processou' ELSE printf('%.2fs', round(CAST(CAST(processing_s AS VARCHAR) AS DECIMAL(38, 12)), 2)) END ||
  ' | Total: ' || CASE WHEN total_s IS NULL THEN 'Não processou' ELSE printf('%.2fs', round(CAST(CAST(total_s AS VARCHAR) AS DECIMAL(38, 12)), 2)) END ||
  ' | DOI: ' || io.key END AS line
FROM io JOIN (SELECT entry_id, row_number() OVER (ORDER BY entry_id) AS ordinal FROM doi_list) o ON o.entry_id = io.entry_id
JOIN lines l ON l.entry_id = io.entry_id
WHERE (io.status IN ('key_not_found', 'publisher_excluded') AND io.key IS NOT NULL)
  OR (l.resolved AND l.parsed AND l.pub IS NOT NULL AND l.chosen_url IS NOT NULL AND io.status <> 'no_url')"""

_DOT = r"(?:\.|[ \t]+[dD][oO][tT][ \t]+|[ \t]*[\[(][dD][oO][tT][\])][ \t]*)"
_WRITTEN = rf"([a-zA-Z0-9._%+-]+)[ \t]*[\[(][aA][tT][\])][ \t]*([a-zA-Z0-9-]+(?:{_DOT}[a-zA-Z0-9-]+)*{_DOT}[a-zA-Z]{{2,}})"
_BROKEN = r"([a-zA-Z0-9._%+-]+)@[ \t]*\r?\n[ \t]*([a-zA-Z0-9.-]+\.[a-zA-Z]{2,})"


def _hidden(form: str, pattern: str, name: str) -> str:
    return f"""
SELECT fetch_id, page_no, '{form}' AS form, CAST(i AS INTEGER) AS match_no, a || '@' || regexp_replace(b, '{_DOT}', '.', 'g') AS email
FROM (SELECT fetch_id, page_no, unnest(regexp_extract_all(text, '{pattern}', 1)) AS a,
             unnest(regexp_extract_all(text, '{pattern}', 2)) AS b, generate_subscripts(regexp_extract_all(text, '{pattern}', 1), 1) AS i
      FROM (SELECT DISTINCT * FROM pdf_pages) {name})"""


MISSED_ADDRESSES_SQL = _hidden("written", _WRITTEN, "w") + "\nUNION ALL" + _hidden("broken", _BROKEN, "b")

CAPTURE_AUDIT_SQL = (
    _ITEMS
    + """,
pg AS (SELECT fetch_id, count(DISTINCT page_no) AS n, min(page_no) AS a, max(page_no) AS z FROM pdf_pages GROUP BY fetch_id)
SELECT fetch_id, 'no_fetch' AS problem FROM pg WHERE fetch_id NOT IN (SELECT fetch_id FROM cr)
UNION ALL SELECT fetch_id, 'no_pages' FROM cr WHERE word = 'pdf' AND fetch_id NOT IN (SELECT fetch_id FROM pg)
UNION ALL SELECT fetch_id, 'page_gap' FROM pg WHERE a <> 1 OR z <> n
UNION ALL SELECT fetch_id, 'unknown_key' FROM cr WHERE doi NOT IN (SELECT key FROM sk WHERE key IS NOT NULL)
UNION ALL SELECT fetch_id, 'other_url' FROM cr LEFT JOIN mf USING (doi) WHERE cr.url IS DISTINCT FROM mf.chosen_url
UNION ALL SELECT fetch_id, 'no_first_try' FROM cr c WHERE attempt = 2
  AND NOT EXISTS (SELECT 1 FROM fl f WHERE f.attempt = 1 AND f.doi = c.doi AND f.url = c.url)
UNION ALL SELECT fetch_id, 'time_order' FROM cr
  WHERE downloaded_at < started_at OR processed_at < downloaded_at OR processed_at < started_at"""
)

RESUME_WORKLIST_SQL = (
    _ITEMS
    + """,
us AS (SELECT key, min(chosen_url) AS url FROM lines WHERE resolved AND parsed AND pub IS NOT NULL AND NOT contains(pub, 'Elsevier')
         AND chosen_url IS NOT NULL GROUP BY key),
st AS (
  SELECT k.key, us.url, k.first_entry_id,
    CASE WHEN k.key NOT IN (SELECT doi FROM oa_metadata) THEN 'lookup'
         WHEN us.url IS NULL THEN NULL
         WHEN fs.first_fetch_id IS NULL THEN 'fetch'
         WHEN fs.used_retry AND fs.retry_fetch_id IS NULL THEN 'retry'
         WHEN cr.word = 'pdf' AND fs.deciding_fetch_id NOT IN (SELECT fetch_id FROM pdf_pages) THEN 'extract' END AS step
  FROM (SELECT key, min(entry_id) AS first_entry_id FROM sk WHERE key IS NOT NULL GROUP BY key) k
  LEFT JOIN us ON us.key = k.key
  LEFT JOIN fs ON fs.doi = k.key AND fs.url = us.url
  LEFT JOIN cr ON cr.fetch_id = fs.deciding_fetch_id)
SELECT key, step, url, first_entry_id FROM st WHERE step IS NOT NULL"""
)

REVISION_DIFFERENCES_SQL = (
    _ITEMS
    + """,
kept AS (SELECT em.fetch_id, count(*) AS n FROM em LEFT JOIN pf USING (fetch_id)
         WHERE pf.first_failed_page IS NULL OR em.page_no < pf.first_failed_page GROUP BY em.fetch_id),
rules AS (
  SELECT io.entry_id, io.key, io.n_emails, coalesce(kept.n, 0) AS kept,
    l.publisher_state = 'missing' OR (json_type(l.body, '$.best_oa_location') = 'OBJECT'
      AND json_type(l.body, '$.best_oa_location.url_for_pdf') IS NULL) AS lacks,
    io.used_retry AND io.word = 'not_pdf' AS retry_type, io.word = 'pdf' AS is_pdf
  FROM io JOIN lines l USING (entry_id) LEFT JOIN kept ON kept.fetch_id = io.deciding_fetch_id
  WHERE l.parsed AND l.pub IS NOT NULL AND NOT contains(l.pub, 'Elsevier') AND io.deciding_fetch_id IS NOT NULL),
counts AS (SELECT *, CASE WHEN NOT lacks AND (is_pdf OR retry_type) THEN kept ELSE 0 END AS first_emails FROM rules)
SELECT entry_id, key, first_emails, n_emails AS latest_emails,
       CASE WHEN lacks THEN 'missing_field' WHEN retry_type THEN 'retry_type' ELSE 'failed_page' END AS cause
FROM counts WHERE first_emails <> n_emails"""
)

HOST_LOAD_REFUSALS_SQL = f"""
WITH f AS (
  SELECT fetch_id, {_host('url')} AS host, started_at, {_word('status', 'content_type')} AS word, error
  FROM (SELECT DISTINCT * FROM fetch_log)),
loads AS (
  SELECT a.fetch_id, a.host, count(*) - 1 AS load,
         any_value(a.word = 'bad_status' OR a.word = 'no_response' AND NOT coalesce(starts_with(a.error, 'certificate_verify_failed'), false)) AS refused
  FROM f a JOIN f b ON a.host = b.host AND b.started_at <= a.started_at AND b.started_at > a.started_at - INTERVAL 10 MINUTE
  GROUP BY a.fetch_id, a.host)
SELECT host, load, count(*) AS fetches, count(*) FILTER (refused) AS refused FROM loads GROUP BY host, load"""
