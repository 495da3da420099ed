"""Addresses matched with authors, and the lists built on that, against row-by-row Python versions."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mailtrail.functions.hidden_emails import hidden_emails
from mailtrail.functions.html import select_texts
from mailtrail.functions.metadata import is_object, parse_body
from mailtrail.operators.fetches import host_load_refusals
from mailtrail.operators.hidden import redacted_pages
from mailtrail.operators.people import match_authors
from mailtrail.plans import report_sql as Q
from mailtrail.plans import reports as R
from mailtrail.plans.jobs import write_sheet
from tests.conftest import duck, scale_dir

DOT = r"(?:\.|[ \t]+[dD][oO][tT][ \t]+|[ \t]*[\[(][dD][oO][tT][\])][ \t]*)"
WRITTEN = rf"([a-zA-Z0-9._%+-]+)[ \t]*[\[(][aA][tT][\])][ \t]*([a-zA-Z0-9-]+(?:{DOT}[a-zA-Z0-9-]+)*{DOT}[a-zA-Z]{{2,}})"
BROKEN = r"([a-zA-Z0-9._%+-]+)@[ \t]*\r?\n[ \t]*([a-zA-Z0-9.-]+\.[a-zA-Z]{2,})"
PLAIN = r"([a-zA-Z0-9._%+-]+)@([a-zA-Z0-9.-]+\.[a-zA-Z]{2,})"


def may_hold(pattern, text):
    """A quick look that spares the plain patterns long runs of letters, on which they are slow."""
    return bool(re.search(r"[\[(]at[\])]", text, re.I)) if pattern == WRITTEN else "@" in text


def found_by_hand(pattern, text):
    if not may_hold(pattern, text or ""):
        return []
    return [f"{m[1]}@{re.sub(DOT, '.', m[2]) if pattern == WRITTEN else m[2]}" for m in re.finditer(pattern, text or "")]


def fold(text):
    return re.sub("[^a-z]", "", unicodedata.normalize("NFD", text or "").lower())


def words(name):
    parts = [w for w in map(fold, re.split(r"[\s-]+", name or "")) if w]
    return {*parts, "".join(parts)} - {""}


def fit(local, given, family):
    best = 0
    for f in words(family):
        for g in words(given):
            if len(g) > 1 and local in (g + f, f + g):
                best = 3
            elif local in (g[0] + f, f + g[0]):
                best = max(best, 2)
    alone = {g for g in words(given) if len(g) > 1} | words(family)
    return max(best, 1 if local in alone else 0)


def matched_by_hand(pairs, authors):
    """{(key, address): (author_id, position, fit, tied)}"""
    of = defaultdict(list)
    for author_id, doi, position, given, family in set(authors):
        of[doi].append((position, author_id, given, family))
    out = {}
    for key, address in pairs:
        fits = sorted((-fit(fold(address.split("@")[0]), g, f), p, a) for p, a, g, f in of[key])
        if fits and fits[0][0] < 0:
            top = fits[0]
            out[key, address] = (top[2], top[1], -top[0], sum(x[0] == top[0] for x in fits))
        else:
            out[key, address] = (None, None, 0, 0)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return scale_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.fixture(scope="module")
def contacts(con):
    return [(e, k, m.lower()) for e, k, m, *_ in con.execute(Q.CONTACT_EXTRACTION_BATCH_SQL).fetchall()]


@pytest.fixture(scope="module")
def authors(con):
    return con.execute("SELECT author_id, doi, position, given, family FROM article_authors").fetchall()


@pytest.fixture(scope="module")
def years(con):
    return dict(con.execute("SELECT entry_id, year FROM doi_list").fetchall())


def test_author_address_match(spark, folder, contacts, authors):
    want = matched_by_hand({(k, a) for _, k, a in contacts}, authors)
    got = R.author_address_match(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r.key, r.address): (r.author_id, r.fit, r.tied) for r in got} == {k: (v[0], *v[2:]) for k, v in want.items()}
    assert {v[2] for v in want.values()} == {0, 1, 2, 3}


def test_odd_names(spark):
    authors = [
        (1, "k", 2, "Zoë-Mae", "Åström"), (2, "k", 1, "Z.", "Astrom"), (3, "k", 3, None, "The O'Neil Group"), (4, "k", 4, "Ana Lima", None),
        (5, "k", 5, "", "  "), (6, "k", 6, "Kå", "Kå"), (6, "k", 6, "Kå", "Kå"), (7, "k", 7, "İpek", "Kaya"), (8, "k", 8, "X", None),
    ]
    locals_ = ["zoe.astrom", "ASTROM-zoemae1", "z_astrom", "mastrom", "astrom", "oneil", "theoneilgroup", "analima", "lima", "kaka", "ka", "ipekkaya", "x", "12", "kka"]
    schema = "author_id long, doi string, position int, given string, family string"
    pairs = [("k", f"{x}@a.test") for x in locals_] + [("other", "lima@a.test")]
    got = match_authors(spark.createDataFrame(pairs, "key string, address string"), spark.createDataFrame(authors, schema)).collect()
    assert {(r.key, r.address): (r.author_id, r.position, r.fit, r.tied) for r in got} == matched_by_hand(pairs, authors)


def test_contact_directory(spark, folder, contacts, authors, years):
    matched = matched_by_hand({(k, a) for _, k, a in contacts}, authors)
    names = {a[0]: a[3:] for a in authors}
    got = {r.address: tuple(r)[1:] for r in R.contact_directory(spark, folder).collect()}
    assert set(got) == {a for _, _, a in contacts}
    for address in got:
        own = [(e, k) for e, k, a in contacts if a == address]
        entry, key = min(own, key=lambda x: (years[x[0]] is None, -(years[x[0]] or 0), x[0]))
        fits = [(-matched[k, address][2], matched[k, address][0]) for k in {k for _, k in own} if matched[k, address][0] is not None]
        author = min(fits)[1] if fits else None
        assert got[address] == (len({k for _, k in own}), key, years[entry], author, *names.get(author, (None, None)))


def outdated_by_hand(pairs, authors, key_year):
    names = {a[0]: (fold(a[3]), fold(a[4])) for a in authors}
    last = defaultdict(dict)
    for (key, address), (author, *_) in matched_by_hand(pairs, authors).items():
        if author is not None and key_year.get(key) is not None and len(names[author][0]) > 1 and names[author][1]:
            own = last[" ".join(names[author])]
            own[address] = max(own.get(address, key_year[key]), key_year[key])
    out = set()
    for name, own in last.items():
        newest = min(own, key=lambda a: (-own[a], a))
        out |= {(name, a, y, newest, own[newest]) for a, y in own.items() if y < own[newest]}
    return out


def test_outdated_addresses(spark, folder, con, contacts, authors, years):
    key_year = defaultdict(lambda: None)
    for entry, key in con.execute(Q.SHEET_KEYS_SQL).fetchall():
        if years[entry] is not None:
            key_year[key] = max(key_year[key] or years[entry], years[entry])
    got = {tuple(r) for r in R.outdated_addresses(spark, folder).collect()}
    assert got == outdated_by_hand({(k, a) for _, k, a in contacts}, authors, key_year)


def test_outdated_addresses_on_made_up_people(spark):
    from mailtrail.operators.people import outdated_addresses

    sheet = [(i, f"10.1000/K{i} ", y) for i, y in enumerate([2001, 2005, 2005, None, 2009, 2009])]
    key = [f"10.1000/k{i}" for i in range(6)]
    contacts = [(0, key[0], "Ann.Lee@old.test"), (1, key[1], "ann.lee@b.test"), (2, key[2], "ann.lee@a.test"), (3, key[3], "lee@none.test"), (4, key[4], "j.ray@x.test"), (0, key[0], "jray@y.test")]
    authors = [(i, key[i], 1, g, f) for i, (g, f) in enumerate([("Ann", "Lee"), ("ANN", "Leé"), ("Ann", "Lee"), ("Ann", "Lee"), ("J", "Ray")])] + [(9, key[0], 2, "J", "Ray")]
    got = outdated_addresses(
        spark.createDataFrame(contacts, "entry_id long, key string, email string"),
        spark.createDataFrame(sheet, "entry_id long, doi string, year int"),
        spark.createDataFrame(authors, "author_id long, doi string, position int, given string, family string"),
    ).collect()
    assert [tuple(r) for r in got] == [("ann lee", "ann.lee@old.test", 2001, "ann.lee@a.test", 2005)]


def complete_by_hand(con, contacts):
    pages = con.execute("SELECT DISTINCT * FROM pdf_pages").fetchall()
    items = con.execute(Q._ITEMS + "SELECT key, deciding_fetch_id FROM io WHERE status IN ('pdf_ok', 'pdf_retry_ok')").fetchall()
    routed = con.execute(Q.ROUTE_ITEMS_SQL).fetchall()
    out = {(k, a): "document" for _, k, a in contacts}
    found = defaultdict(set)
    for fetch, _, text, *_ in pages:
        found[fetch] |= {a.lower() for p in (WRITTEN, BROKEN) for a in found_by_hand(p, text)}
    for key, fetch in items:
        for a in found[fetch]:
            out.setdefault((key, a), "recovered")
    excluded = {k for _, k, branch in routed if branch == "page_residential"}
    captures = con.execute(
        "SELECT doi, html FROM (SELECT *, row_number() OVER (PARTITION BY doi, environment ORDER BY captured_at DESC, capture_id DESC) AS n FROM landing_pages) WHERE n = 1"
    ).fetchall()
    for key, html in captures:
        if key in excluded:
            for text in select_texts(html):
                if re.fullmatch(PLAIN, text):
                    out.setdefault((key, text.lower()), "landing")
    return out


def test_complete_contacts_and_sheet(spark, folder, con, contacts, authors):
    want = complete_by_hand(con, contacts)
    got = R.complete_contacts(spark, folder).collect()
    assert len(got) == len(want) and {(r.key, r.address): r.source for r in got} == want
    assert set(want.values()) == {"document", "recovered", "landing"}

    matched, names = matched_by_hand(want, authors), {a[0]: a[3:] for a in authors}
    of = defaultdict(list)
    for (key, address), (author, position, fits, _) in matched.items():
        of[key].append((-fits, position or 0, address, author))
    titles = dict(con.execute("SELECT entry_id, title FROM doi_list").fetchall())
    sheet = []
    for entry, key in con.execute(Q.SHEET_KEYS_SQL).fetchall():
        best = min(of[key])[2:] if of[key] else (None, None)
        sheet.append((entry, key, titles[entry], *best, *names.get(best[1], (None, None)), len(of[key])))
    assert sorted(map(tuple, R.contact_sheet(spark, folder).collect())) == sorted(sheet)


def test_a_sheet_reads_back_unchanged(spark, tmp_path):
    texts = [None, "", " a ", 'say "hi", \\ and \\"', "two\nlines\r\nand more", "\\N", ",", "é\t", "#", "﻿x"]
    df = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    back = {r.n: r.text for r in write_sheet(df, str(tmp_path / "sheet")).collect()}
    assert back == dict(enumerate(texts))


def test_delivery_changes(spark, folder, con, contacts):
    cut = "2026-03-01 00:00:00"
    early = duck(folder)
    for table, column in {"doi_list": "added_at", "oa_metadata": "looked_up_at", "fetch_log": "started_at", "pdf_pages": "extracted_at"}.items():
        early.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet') WHERE {column} <= '{cut}+00'")
    before = {(k, m.lower()) for _, k, m, *_ in early.execute(Q.CONTACT_EXTRACTION_BATCH_SQL).fetchall()}
    now = {(k, a) for _, k, a in contacts}
    want = {(*x, "added") for x in now - before} | {(*x, "removed") for x in before - now}
    got = [tuple(r) for r in R.delivery_changes(spark, folder, cut).collect()]
    assert len(got) == len(want) and set(got) == want
    assert R.delivery_changes(spark, folder, "2027-01-01 00:00:00").count() == 0


def redacted_by_hand(text):
    n = 0
    for pattern in (WRITTEN, BROKEN, PLAIN):
        if not may_hold(pattern, text):
            continue
        emails = iter(found_by_hand(pattern, text))
        text, k = re.subn(pattern, lambda m: f"<{hashlib.sha256(next(emails).lower().encode()).hexdigest()}>", text)
        n += k
    return text, n


def test_redacted_pages(spark, folder, con):
    want = {(f, p): (text, 0) if text is None else redacted_by_hand(text) for f, p, text in con.execute("SELECT DISTINCT fetch_id, page_no, text FROM pdf_pages").fetchall()}
    got = {(r.fetch_id, r.page_no): (r.text, r.n_redacted) for r in R.redacted_pages(spark, folder).collect()}
    assert got == want and sum(n for _, n in want.values())


#: Made-up texts with addresses at the edges, side by side and in very long runs.
ODD_TEXTS = [
    None, "", "a@b.org", "a@b.orgc@d.net x", "jo [at] mail dot ka dot test", "(jo(AT)b[dot]org-x (at) c.org)", "a@\n b.org\nx@ \r\n\tc.d.org.", "x[at]b.9.org.1", "x (at) y.1.2",
    "x [at] dot dot dot dot org", "é@b.org ü[at]b.org", "a@\nb.org@c.net", "z(at)" * 50, "b" * 200000, "x [at] " + "a." * 50000 + "org", "a b " * 50000, "jo [at] " + "b (dot) " * 20000,
]


def test_hidden_addresses_in_odd_texts(spark):
    df = spark.createDataFrame([(i, 1, t) for i, t in enumerate(ODD_TEXTS)], "fetch_id long, page_no int, text string")
    got = {r.fetch_id: r.all for r in df.select("fetch_id", hidden_emails(F.col("text")).alias("all")).collect()}
    masked = {r.fetch_id: (r.text, r.n_redacted) for r in redacted_pages(df).collect()}
    for i, text in enumerate(ODD_TEXTS):
        if len(text or "") < 1000:  # the patterns as written take too long on the others
            want = [(form, n, a) for form, p in (("written", WRITTEN), ("broken", BROKEN)) for n, a in enumerate(found_by_hand(p, text), 1)]
            assert [tuple(x) for x in got[i]] == want
            assert masked[i] == ((None, 0) if text is None else redacted_by_hand(text))
    assert got[14][0].email == "x@" + "a." * 50000 + "org"


def test_address_locations(spark, folder, con):
    want = defaultdict(int)
    for table, row_id, text, page in (("doi_list", "entry_id", "title", "NULL"), ("oa_metadata", "lookup_id", "body", "NULL"), ("pdf_pages", "fetch_id", "text", "page_no"), ("landing_pages", "capture_id", "html", "NULL")):
        for i, p, t in con.execute(f"SELECT DISTINCT {row_id}, {page}, {text} FROM {table}").fetchall():
            for a in (a for pattern in (PLAIN, WRITTEN, BROKEN) for a in found_by_hand(pattern, t)):
                want[a.lower(), table, i, p] += 1
    got = {tuple(r)[:4]: r.n_matches for r in R.address_locations(spark, folder).collect()}
    assert got == want
    some = sorted({a for a, *_ in want})[:3]
    few = {tuple(r)[:4]: r.n_matches for r in R.address_locations(spark, folder, [a.upper() for a in some]).collect()}
    assert few == {k: n for k, n in want.items() if k[0] in some}


@pytest.mark.parametrize("environment", ["residential", "institutional"])
def test_landing_page_outcomes(spark, folder, con, environment):
    html = dict(con.execute("SELECT capture_id, html FROM landing_pages").fetchall())
    rows = R.landing_page_outcomes(spark, folder, environment).collect()
    routed = {e for e, _, branch in con.execute(Q.ROUTE_ITEMS_SQL).fetchall() if branch == "page_residential"}
    assert {r.entry_id for r in rows} == routed and len(rows) == len(routed)
    assert sum(r.n_contacts for r in rows) == R.landing_page_contacts(spark, folder, environment).count()
    for r in rows:
        page = html.get(r.capture_id)
        contacts = len(select_texts(page))
        status = "no_capture" if r.capture_id is None else "no_html" if page is None else "failed" if contacts < r.icons else "ok" if contacts else "no_contacts"
        assert (r.n_contacts, r.status) == (contacts, status)


def test_icons_and_failed_pages(spark):
    from mailtrail.functions.html import read_panels
    from mailtrail.operators.landing import PAGE_ICONS

    # A made-up page: two authors with an envelope icon, one of whose address panels is missing.
    icon = '<svg class="icon icon-envelope react-xocs-author-icon u-fill-grey8"/>'
    page = f'<a>{icon}</a><SVG class="icon-envelope"></SVG><div class="e-address"><b class="anchor-text">a@b.org</b></div>{icon}'
    assert read_panels(page, icon=PAGE_ICONS["residential"]) == (["a@b.org"], 2)
    assert read_panels(page, icon=PAGE_ICONS["institutional"]) == (["a@b.org"], 3)


def test_load_counts_fetches_just_before(spark):
    rows = [(i, "http://h.test/", t, 503 if t > 600 else 200, None, None) for i, t in enumerate([0, 0, 1, 599, 600, 601, 1201, 5000])]
    df = spark.createDataFrame(rows, "fetch_id long, url string, s long, status int, content_type string, error string").withColumn("started_at", F.timestamp_seconds("s"))
    got = {r.load: (r.fetches, r.refused) for r in host_load_refusals(df.unionByName(df)).collect()}
    assert got == {0: (2, 2), 1: (2, 0), 2: (3, 1), 3: (1, 0)}


def test_bodies_that_are_one_json_object(spark):
    good = ['{"publisher":"x"}', ' {"a":1}\n', '{"a":1,"a":2}', '{"best_oa_location":{"url":"a","url":"b"}}']
    bad = ['{"publisher":"x"}] trailing', "{'publisher':'x'}", '{"publisher":"x"} y', '{"a":1},2', "[1]", '{"a":1', "", None, '{"a":1,"a":2}] x', '{"a":1}, {"a":1}', "5"]
    df = spark.createDataFrame([(b,) for b in good + bad], "body string")
    parsed = df.select("body", parse_body(F.col("body")).alias("v"))
    got = {r.body: (r.ok, r.url) for r in parsed.select("body", F.coalesce(is_object(F.col("v")), F.lit(False)).alias("ok"), F.try_variant_get("v", "$.best_oa_location.url", "string").alias("url")).collect()}
    assert {b for b, (ok, _) in got.items() if ok} == set(good)
    assert got[good[3]][1] == "b"


def test_standing_page_facts_grow_by_new_pages_only(spark, tmp_path):
    from mailtrail.operators.pages import page_facts
    from mailtrail.plans.incremental import standing_page_facts
    from mailtrail.sources import PDF_PAGES, read_table

    pages = read_table(spark, f"{scale_dir('odd')}/pdf_pages.parquet", PDF_PAGES)
    path, page = str(tmp_path / "facts"), ["fetch_id", "page_no"]
    early = pages.where(F.pmod(F.xxhash64(*page), F.lit(3)) > 0)  # the others come late
    first = standing_page_facts(spark, early, path).count()
    for _ in range(2):
        both = standing_page_facts(spark, pages, path)
        assert sorted(map(str, both.collect())) == sorted(map(str, page_facts(pages).collect()))
    assert first == early.select(*page).distinct().count() < both.count()
