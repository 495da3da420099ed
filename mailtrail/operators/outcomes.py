"""One outcome per sheet line, and the reports built on it.

The decision for a line takes, in order: resolution of its key, the parsed metadata, the
publisher rule, the chosen URL, the deciding fetch of (key, chosen_url) and the page-failure flag
of that fetch's document. All inputs are joined on narrow columns; page texts never take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.times import duration_text, seconds_between, utc_date
from mailtrail.operators.joins import left_join_spread
from mailtrail.operators.fetches import first_success, response_host, response_word
from mailtrail.operators.metadata import DEFAULT_NEEDLE, line_metadata, publisher_text
from mailtrail.operators.pages import document_stats, page_facts

PDF_STATUSES = ("pdf_ok", "pdf_retry_ok")

# Origin labels of the document branch: first attempt, and second attempt after a certificate failure.
ORIGIN_FIRST = "pdf normal"
ORIGIN_RETRY = "pdf fallback"

# Fallback words of the log line when a stage time is missing.
NOT_DOWNLOADED = "Não baixou"
NOT_PROCESSED = "Não processou"


def page_failures(pdf_pages: DataFrame) -> DataFrame:
    """fetch_id, first_failed_page for documents with a failed page (narrow scan, no text)."""
    return (
        pdf_pages.where(F.col("error").isNotNull())
        .groupBy("fetch_id")
        .agg(F.min("page_no").alias("first_failed_page"))
    )


def decide_items(
    doi_list: DataFrame,
    oa_metadata: DataFrame,
    fetch_log: DataFrame,
    pdf_pages: DataFrame,
    needle: str = DEFAULT_NEEDLE,
    on_missing: str = "keep",
) -> DataFrame:
    """Every sheet line with its status and the deciding fetch.

    Columns: entry_id, key, status, publisher (as the rule reads it), metadata_publisher (the
    field's text, null when missing), publisher_state, pdf_link_state, chosen_url, deciding_fetch_id and
    its http_status, used_retry, word, host,
    first_failed_page, pdf_with_failed_page, download_s, processing_s, total_s.
    ``on_missing`` says what a body without a publisher field means (see ``publisher_text``).
    """
    lines = line_metadata(doi_list, oa_metadata)
    fs = first_success(fetch_log)
    with_fetch = lines.join(
        fs, (lines["key"] == fs["doi"]) & (lines["chosen_url"] == fs["url"]), "left"
    ).drop("doi", "url")
    fails = page_failures(pdf_pages).withColumnRenamed("fetch_id", "_ff")
    d = left_join_spread(with_fetch, fails, "deciding_fetch_id", "_ff", "entry_id").drop("_ff")

    pub = publisher_text(on_missing)
    word = response_word(F.col("d_status"), F.col("d_content_type"))
    used_retry = F.coalesce(F.col("used_retry"), F.lit(False))
    has_failed = F.col("first_failed_page").isNotNull()
    deciding = F.col("deciding_fetch_id")
    status = (
        F.when(~F.col("resolved"), "key_not_found")
        .when(~F.col("parsed") | pub.isNull(), "processing_failed")
        .when(F.contains(pub, F.lit(needle)), "publisher_excluded")
        .when(F.col("chosen_url").isNull(), "no_url")
        .when(F.col("first_fetch_id").isNull(), "processing_failed")
        .when(used_retry & deciding.isNull(), "retry_failed")
        .when(deciding.isNull(), "processing_failed")
        .when((word == "pdf") & has_failed, "processing_failed")
        .when((word == "pdf") & used_retry, "pdf_retry_ok")
        .when(word == "pdf", "pdf_ok")
        .otherwise(word)
    )
    return d.select(
        "entry_id",
        "key",
        status.alias("status"),
        pub.alias("publisher"),
        F.col("publisher").alias("metadata_publisher"),
        "publisher_state",
        "pdf_link_state",
        "chosen_url",
        "deciding_fetch_id",
        F.col("d_status").alias("http_status"),
        used_retry.alias("used_retry"),
        F.when(deciding.isNotNull(), word).alias("word"),
        F.when(deciding.isNotNull(), response_host(word, F.col("d_final_url"))).alias("host"),
        "first_failed_page",
        (deciding.isNotNull() & (word == "pdf") & has_failed & F.col("resolved") & F.col("parsed") & pub.isNotNull()
         & ~F.contains(pub, F.lit(needle))).alias("pdf_with_failed_page"),
        F.col("d_started_at").alias("started_at"),
        seconds_between(F.col("d_started_at"), F.col("d_downloaded_at")).alias("download_s"),
        seconds_between(F.col("d_downloaded_at"), F.col("d_processed_at")).alias("processing_s"),
        seconds_between(F.col("d_started_at"), F.col("d_processed_at")).alias("total_s"),
    )


OUTCOME_COLUMNS = ["entry_id", "key", "status", "n_emails", "host", "download_s", "processing_s", "total_s"]


def with_email_counts(items: DataFrame, facts: DataFrame) -> DataFrame:
    """Add n_emails: the deciding document's match count for pdf statuses, else 0."""
    counts = document_stats(facts).select(F.col("fetch_id").alias("_cf"), F.col("n_emails").alias("_n"))
    j = left_join_spread(items, counts, "deciding_fetch_id", "_cf", "entry_id")
    n = F.when(F.col("status").isin(*PDF_STATUSES), F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0))
    return j.withColumn("n_emails", n.cast("long")).drop("_cf", "_n")


def item_outcomes(
    doi_list: DataFrame,
    oa_metadata: DataFrame,
    fetch_log: DataFrame,
    pdf_pages: DataFrame,
    needle: str = DEFAULT_NEEDLE,
    keep_internal: bool = False,
    on_missing: str = "keep",
) -> DataFrame:
    """One outcome per sheet line: entry_id, key, status, n_emails, host, download_s, processing_s, total_s."""
    items = decide_items(doi_list, oa_metadata, fetch_log, pdf_pages, needle, on_missing)
    out = with_email_counts(items, page_facts(pdf_pages))
    return out if keep_internal else out.select(*OUTCOME_COLUMNS)


def elapsed_text(outcomes: DataFrame) -> DataFrame:
    """entry_id, download_text, processing_text, total_text as the runs print them."""
    return outcomes.select(
        "entry_id",
        duration_text(F.col("download_s"), NOT_DOWNLOADED).alias("download_text"),
        duration_text(F.col("processing_s"), NOT_PROCESSED).alias("processing_text"),
        duration_text(F.col("total_s"), NOT_PROCESSED).alias("total_text"),
    )


def outcome_rollup(outcomes: DataFrame) -> DataFrame:
    """level 0 per (status, host), level 1 per status, level 2 overall: lines and emails.

    A ROLLUP: one Expand plus a partial/final aggregate; grouping_id tells a real null host from
    a subtotal.
    """
    g = outcomes.rollup("status", "host").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("lines"), F.sum("n_emails").cast("long").alias("emails")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return g.select(level.alias("level"), "status", "host", "lines", "emails")


def daily_outcome_counts(items_with_counts: DataFrame) -> DataFrame:
    """day (UTC date of the deciding fetch's start), status, lines, emails; lines without a deciding fetch left out."""
    d = items_with_counts.where(F.col("deciding_fetch_id").isNotNull())
    return d.groupBy(utc_date(F.col("started_at")).alias("day"), "status").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n_emails").cast("long").alias("emails")
    )


def slowest_items(outcomes: DataFrame, k: int = 50) -> DataFrame:
    """rank, entry_id, key, host, total_s of the k lines with the greatest total_s (the cap is the feature)."""
    from pyspark.sql import Window

    top = outcomes.where(F.col("total_s").isNotNull()).orderBy(F.desc("total_s"), "entry_id").limit(k)
    w = Window.orderBy(F.desc("total_s"), "entry_id")
    return top.select(F.row_number().over(w).alias("rank"), "entry_id", "key", "host", "total_s")


def documents_without_contacts(items_with_counts: DataFrame, facts: DataFrame) -> DataFrame:
    """entry_id, key, fetch_id, n_pages, empty_pages for pdf lines that yielded no address."""
    stats = document_stats(facts).select(F.col("fetch_id").alias("_sf"), "n_pages", "empty_pages")
    z = items_with_counts.where(F.col("status").isin(*PDF_STATUSES) & (F.col("n_emails") == 0))
    j = z.join(stats, z["deciding_fetch_id"] == stats["_sf"], "left")
    return j.select(
        "entry_id",
        "key",
        F.col("deciding_fetch_id").alias("fetch_id"),
        F.coalesce(F.col("n_pages"), F.lit(0)).cast("long").alias("n_pages"),
        F.coalesce(F.col("empty_pages"), F.lit(0)).cast("long").alias("empty_pages"),
    )


def first_contact_pages(items: DataFrame, facts: DataFrame) -> DataFrame:
    """first_page, documents, share, cumulative_share over the deciding PDF documents.

    first_page is the 1-based position, among the document's pages, of the first page holding an
    address (null when none does), so documents numbering pages from 0 or from 1 agree. It shows
    how deep into a document contact addresses sit. Each document counts once even when several
    lines share it. cumulative_share runs in first_page order with the null group last.

    Per-document work is grouped aggregates and a join on fetch_id (the pages of a long document
    are split over tasks); only the final table, one row per distinct first_page, is ordered
    in one window.
    """
    from pyspark.sql import Window

    docs = items.where(F.col("status").isin(*PDF_STATUSES)).select(F.col("deciding_fetch_id").alias("fetch_id")).distinct()
    first = facts.where(F.size("emails") > 0).groupBy("fetch_id").agg(F.min("page_no").alias("_first"))
    depth = (
        facts.select("fetch_id", "page_no")
        .join(first, "fetch_id")
        .where(F.col("page_no") <= F.col("_first"))
        .groupBy("fetch_id")
        .agg(F.count(F.lit(1)).cast("int").alias("first_page"))
    )
    g = docs.join(depth, "fetch_id", "left").groupBy("first_page").agg(F.count(F.lit(1)).alias("documents"))
    total = F.sum("documents").over(Window.partitionBy())
    running = F.sum("documents").over(
        Window.orderBy(F.col("first_page").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return g.select("first_page", "documents", (F.col("documents") / total).alias("share"), (running / total).alias("cumulative_share"))


def yield_by_year(items_with_counts: DataFrame, doi_list: DataFrame) -> DataFrame:
    """year, lines, resolved, pdf_lines, with_contacts, contact_rows per publication year of the sheet.

    lines: sheet lines of the year (null year is its own group); resolved: lines whose key
    resolves; pdf_lines: lines with a pdf status; with_contacts: lines with n_emails above 0;
    contact_rows: sum of n_emails. One grouped aggregate after a join on entry_id.
    """
    years = doi_list.select("entry_id", "year")
    j = items_with_counts.select("entry_id", "status", "n_emails").join(years, "entry_id", "inner")
    return j.groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") != "key_not_found").alias("resolved"),
        F.count_if(F.col("status").isin(*PDF_STATUSES)).alias("pdf_lines"),
        F.count_if(F.col("n_emails") > 0).alias("with_contacts"),
        F.sum("n_emails").cast("long").alias("contact_rows"),
    )


def refetch_candidates(items: DataFrame, doi_list: DataFrame, oa_metadata: DataFrame) -> DataFrame:
    """entry_id, key, status, candidate_no, candidate_url, host_type: other places to fetch from.

    Lines that reached the fetch stage (resolved, parsed, publisher kept, a URL chosen) but ended
    without a PDF get every entry of their latest found body's oa_locations whose URL differs
    from the chosen one, in list order. Joins are on entry_id and lookup_id, one row per line and
    per lookup on the narrow sides.
    """
    from mailtrail.operators.metadata import location_candidates, resolved_lines

    reached = items.where(
        F.col("publisher").isNotNull()
        & F.col("chosen_url").isNotNull()
        & ~F.col("status").isin("key_not_found", "publisher_excluded", "no_url", *PDF_STATUSES)
    ).select("entry_id", "key", "status", "chosen_url")
    looked = resolved_lines(doi_list, oa_metadata).select("entry_id", "lookup_id")
    j = reached.join(looked, "entry_id", "inner").join(location_candidates(oa_metadata), "lookup_id", "inner")
    keep = F.col("candidate_url").isNotNull() & (F.col("candidate_url") != F.col("chosen_url"))
    return j.where(keep).select("entry_id", "key", "status", "candidate_no", "candidate_url", "host_type")


def contacts_per_publisher(items_with_counts: DataFrame) -> DataFrame:
    """publisher, lines, with_contacts, contact_rows over lines that resolved.

    Publisher is '' when missing; JSON null and unparsed bodies form the null group.
    """
    lines = items_with_counts.where(F.col("status") != "key_not_found")
    return lines.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("n_emails") > 0).alias("with_contacts"),
        F.sum("n_emails").cast("long").alias("contact_rows"),
    )


# Status words of the runs' per-item log line, by outcome status.
LOG_WORDS = {
    "pdf_ok": "pdf normal",
    "pdf_retry_ok": "pdf fallback",
    "not_found": "página vazia",
    "not_pdf": "não é pdf",
    "bad_status": "inválido",
    "retry_failed": "fallback falhou",
    "processing_failed": "processamento falhou",
}


def outcome_log(items_with_counts: DataFrame, ordinals: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """entry_id, ordinal, line: the log line that the runs print for a sheet line.

    A line reaches the fetch stage when it resolved, parsed, passed the publisher rule and has a
    chosen URL. Unknown keys and excluded publishers have short lines of their own; lines without a
    key, without a URL, or whose body does not parse have none. At the fetch stage the text is
    ``[DOI <ordinal>] | Status: <word> | Emails encontrados: <n> | Host: <host or None> |
    Download: <s> | Processamento: <s> | Total: <s> | DOI: <key>`` with the durations as in
    elapsed_text. ``ordinals`` holds entry_id, ordinal (the global line number).
    """
    short = F.col("status").isin("key_not_found", "publisher_excluded")
    reached = items_with_counts.where(
        (short & F.col("key").isNotNull()) | F.col("publisher").isNotNull()
        & F.col("chosen_url").isNotNull()
        & ~F.col("status").isin("key_not_found", "publisher_excluded", "no_url")
    )
    word = F.coalesce(*[F.when(F.col("status") == k, F.lit(v)) for k, v in LOG_WORDS.items()], F.col("status"))
    j = reached.join(ordinals.select("entry_id", "ordinal"), "entry_id", "inner")
    line = F.concat(
        F.lit("[DOI "), F.col("ordinal").cast("string"), F.lit("] | Status: "), word,
        F.lit(" | Emails encontrados: "), F.col("n_emails").cast("string"),
        F.lit(" | Host: "), F.coalesce(F.col("host"), F.lit("None")),
        F.lit(" | Download: "), duration_text(F.col("download_s"), NOT_DOWNLOADED),
        F.lit(" | Processamento: "), duration_text(F.col("processing_s"), NOT_PROCESSED),
        F.lit(" | Total: "), duration_text(F.col("total_s"), NOT_PROCESSED),
        F.lit(" | DOI: "), F.col("key"),
    )
    line = (
        F.when(F.col("status") == "key_not_found", F.concat(F.lit("Página vazia para DOI "), F.col("key")))
        .when(F.col("status") == "publisher_excluded", F.concat(F.lit("[DOI "), F.col("ordinal").cast("string"), F.lit(f"] | {needle} | DOI: "), F.col("key")))
        .otherwise(line)
    )
    return j.select("entry_id", "ordinal", line.alias("line"))
