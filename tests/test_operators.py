"""Operators against brute-force versions, round trips and laws, on small rows built here and on the test tables."""

from __future__ import annotations

import os
import random
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mailtrail.operators import outcomes as O
from mailtrail.operators.fetch_model import first_attempts, score, train
from mailtrail.operators.graph import coauthor_components
from mailtrail.operators.ranking import global_rank, rank_within
from mailtrail.plans import reports as R
from mailtrail.plans.incremental import batch_bounds, run_batch_increment
from mailtrail.sources import Tables
from mailtrail.streaming.contacts_stream import start_contact_stream
from tests.conftest import duck, duck_rows, scale_dir, spark_rows


def test_rank_within_matches_python(spark):
    rnd = random.Random(3)
    # One hot group with most rows, null groups, ties broken by the unique id.
    rows = [(i, rnd.choice(["hot"] * 8 + ["a", "b", None]), rnd.randint(0, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = {r.id: r.rk for r in rank_within(df, ["g"], ["v", "id"], "rk", num_partitions=7).collect()}
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        want.update({r[0]: k for k, r in enumerate(members, start=1)})
    assert got == want


def test_global_rank_is_gapless_and_ordered(spark):
    rows = [(i, (i * 7919) % 1000) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = sorted((r.rk, r.v, r.id) for r in global_rank(df, ["v", "id"], "rk", num_partitions=5).collect())
    assert [g[0] for g in got] == list(range(1, 5001))
    assert [(g[1], g[2]) for g in got] == sorted((v, i) for i, v in rows)


def test_one_outcome_per_line_and_counts_add_up(spark):
    folder = scale_dir("odd")
    t = Tables.read(spark, folder)
    outcomes = R.item_outcomes(spark, folder)
    assert outcomes.count() == t.doi_list.count()
    assert outcomes.select("entry_id").distinct().count() == t.doi_list.count()
    contacts = R.contact_extraction_batch(spark, folder)
    assert contacts.count() == outcomes.agg(F.sum("n_emails")).first()[0]


def test_resolved_and_missed_split_the_lines(spark):
    folder = scale_dir("odd")
    resolved = {r.entry_id for r in R.resolve_keys(spark, folder).collect()}
    missed = {r.entry_id for r in R.missed_keys(spark, folder).collect()}
    lines = {r.entry_id for r in Tables.read(spark, folder).doi_list.collect()}
    assert not resolved & missed and resolved | missed == lines


def test_seeded_shuffle_keeps_the_multiset(spark):
    folder = scale_dir("sf0.01")
    shuffled = sorted((r.entry_id, r.key) for r in R.seeded_shuffle(spark, folder).collect())
    assert shuffled == sorted((r.entry_id, r.key) for r in R.sheet_keys(spark, folder).collect())


def test_parquet_round_trip_keeps_values_and_types(spark):
    folder = scale_dir("sf0.01")
    back = R.write_contacts_parquet(spark, folder)
    direct = R.contact_extraction_batch(spark, folder)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in direct.schema]
    assert spark_rows(back) == spark_rows(direct)


def test_stream_restart_loses_and_repeats_nothing(spark):
    folder = scale_dir("sf0.01")
    t = Tables.read(spark, folder)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "pages")
    os.makedirs(src)
    table = pq.read_table(os.path.join(folder, "pdf_pages.parquet"))
    n = table.num_rows
    # The page table split into four arriving files; a re-delivered slice goes into the last one.
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    pq.write_table(parts[0], os.path.join(src, "p0.parquet"))
    pq.write_table(parts[1], os.path.join(src, "p1.parquet"))
    start_contact_stream(spark, t, src, out, ckpt).awaitTermination()
    first = spark.read.parquet(out).count()
    pq.write_table(parts[2], os.path.join(src, "p2.parquet"))
    import pyarrow as pa

    pq.write_table(pa.concat_tables([parts[3], parts[0].slice(0, 50)]), os.path.join(src, "p3.parquet"))
    start_contact_stream(spark, t, src, out, ckpt).awaitTermination()
    got = spark_rows(spark.read.parquet(out).select("entry_id", "key", "email", "origin", "fetch_id", "page_no", "match_no"))
    from mailtrail.plans.report_sql import CONTACT_EXTRACTION_STREAM_SQL

    want = duck_rows(duck(folder), CONTACT_EXTRACTION_STREAM_SQL)
    assert 0 < first < len(got)
    assert got == want


def test_incremental_merge_equals_batch_and_rerun_is_a_no_op(spark):
    folder = scale_dir("odd")
    t = Tables.read(spark, folder)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    contacts, outcomes = os.path.join(work, "contacts"), os.path.join(work, "outcomes")
    cuts = [datetime(2026, 2, 1), datetime(2026, 2, 20, 12), datetime(2026, 3, 10)]
    for start, end in batch_bounds(cuts):
        run_batch_increment(spark, t, start, end, contacts, outcomes)
    cols = ["entry_id", "key", "email", "origin", "fetch_id", "page_no", "match_no"]
    once = spark_rows(spark.read.parquet(contacts).select(*cols))
    start, end = batch_bounds(cuts)[1]
    run_batch_increment(spark, t, start, end, contacts, outcomes)
    again = spark_rows(spark.read.parquet(contacts).select(*cols))
    assert once == again == spark_rows(R.contact_extraction_batch(spark, folder))
    assert spark_rows(spark.read.parquet(outcomes).select(*O.OUTCOME_COLUMNS)) == spark_rows(R.item_outcomes(spark, folder))


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    # Made-up addresses on made-up keys; one key carries many addresses.
    rows = [("hot", f"h{i}@x.org") for i in range(40)]
    rows += [(f"k{rnd.randint(0, 60)}", f"A{rnd.randint(0, 90)}@Y.org") for _ in range(150)]
    rows += [("k1", "h3@x.org"), (None, "lonely@x.org")]
    df = spark.createDataFrame(rows, "key string, email string")
    got = {r.address: (r.group_id, r.group_size) for r in coauthor_components(df).collect()}

    parent: dict[str, str] = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    by_key: dict[str, list[str]] = {}
    for k, e in rows:
        if k is not None:
            by_key.setdefault(k, []).append(e.lower())
    for addrs in by_key.values():
        for a in addrs:
            ra, rb = find(a), find(addrs[0])
            if ra != rb:
                parent[ra] = rb
    groups: dict[str, list[str]] = {}
    for a in {a for addrs in by_key.values() for a in addrs}:
        groups.setdefault(find(a), []).append(a)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    assert got == want


def _held_out_brier(ex):
    cut = ex.agg(F.percentile_approx(F.unix_micros("started_at"), 0.7)).first()[0]
    older = ex.where(F.unix_micros("started_at") <= cut)
    newer = ex.where(F.unix_micros("started_at") > cut)
    base = older.agg(F.avg("label")).first()[0]
    scored = score(newer, train(older), base)
    return scored.agg(
        F.avg((F.col("p_pdf") - F.col("label")) ** 2), F.avg((F.lit(base) - F.col("label")) ** 2)
    ).first()


def test_fetch_model_learns_host_effects_on_held_out_fetches(spark):
    rnd = random.Random(11)
    # Made-up first attempts: each host has its own chance of answering with a PDF.
    rates = {"good.example": 0.9, "fair.example": 0.5, "poor.example": 0.1}
    t0 = datetime(2026, 1, 5)
    rows = []
    for i in range(3000):
        host = rnd.choice(list(rates))
        ok = rnd.random() < rates[host]
        rows.append(
            (i, f"10.1/{i}", 1, f"https://{host}/bitstream/{i}/fulltext.pdf", 200 if ok else 404,
             "application/pdf" if ok else "text/html", t0 + timedelta(minutes=i))
        )
    log = spark.createDataFrame(
        rows, "fetch_id long, doi string, attempt int, url string, status int, content_type string, started_at timestamp"
    )
    model_brier, base_brier = _held_out_brier(first_attempts(log))
    assert model_brier < 0.8 * base_brier


def test_fetch_model_does_not_overfit_the_log(spark):
    t = Tables.read(spark, scale_dir("sf0.1"))
    model_brier, base_brier = _held_out_brier(first_attempts(t.fetch_log))
    assert model_brier <= 1.01 * base_brier


def test_missing_publisher_is_kept_or_fails_by_setting(spark):
    """A body without a publisher field: '' and kept by default, a failed line with on_missing='fail'.

    The keys, bodies and URLs are made up for the test.
    """
    from mailtrail.operators.metadata import exclude_publisher, route_items
    from mailtrail.sources.tables import DOI_LIST, FETCH_LOG, OA_METADATA, PDF_PAGES

    t0 = datetime(2026, 1, 5)
    sheet = spark.createDataFrame(
        [(1, "10.1000/a", None, None, "s", t0), (2, "10.1000/b", None, None, "s", t0), (3, "10.1000/c", None, None, "s", t0)],
        DOI_LIST,
    )
    loc = '"best_oa_location": {"url_for_pdf": "https://x.example/p.pdf"}'
    meta = spark.createDataFrame(
        [
            (11, "10.1000/a", t0, 200, '{"publisher": "Acme", ' + loc + "}"),
            (12, "10.1000/b", t0, 200, "{" + loc + "}"),
            (13, "10.1000/c", t0, 200, '{"publisher": null, ' + loc + "}"),
        ],
        OA_METADATA,
    )
    url = "https://x.example/p.pdf"
    fetched = spark.createDataFrame(
        [(20 + i, k, 1, url, url, 200, "application/pdf", None, t0, t0, t0, 10) for i, k in enumerate("abc")],
        FETCH_LOG,
    ).withColumn("doi", F.concat(F.lit("10.1000/"), F.col("doi")))
    no_pages = spark.createDataFrame([], PDF_PAGES)

    def kept(on_missing):
        return sorted((r.entry_id, r.publisher) for r in exclude_publisher(sheet, meta, on_missing=on_missing).collect())

    def statuses(on_missing):
        items = O.decide_items(sheet, meta, fetched, no_pages, on_missing=on_missing)
        return {r.entry_id: r.status for r in items.collect()}

    def branches(on_missing):
        return {r.entry_id: r.branch for r in route_items(sheet, meta, on_missing=on_missing).collect()}

    assert kept("keep") == [(1, "Acme"), (2, "")]
    assert kept("fail") == [(1, "Acme")]
    assert statuses("keep") == {1: "pdf_ok", 2: "pdf_ok", 3: "processing_failed"}
    assert statuses("fail") == {1: "pdf_ok", 2: "processing_failed", 3: "processing_failed"}
    assert branches("keep") == {1: "document", 2: "document", 3: None}
    assert branches("fail") == {1: "document", 2: None, 3: None}
    with pytest.raises(ValueError):
        kept("drop")


def test_batch_jobs_remove_their_intermediate_tables(spark):
    """The batch job and an incremental batch leave no intermediate folder below the checkpoint root."""
    from mailtrail.plans.jobs import run_batch
    from mailtrail.session import checkpoint_root

    root = os.path.join(checkpoint_root(spark).removeprefix("file:"), "mailtrail")
    intermediate = ("page-facts-", "items-", "batch-items-", "batch-page-facts-", "merge-staging-")

    def leftovers():
        names = os.listdir(root) if os.path.isdir(root) else []
        return {n for n in names if n.startswith(intermediate)}

    before = leftovers()
    t = Tables.read(spark, scale_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    r = run_batch(spark, t, f"{out}/contacts", f"{out}/outcomes", f"{out}/masked")
    assert r.contacts.count() == r.masked.count()
    assert r.outcomes.count() == t.doi_list.count()
    run_batch_increment(spark, t, None, None, f"{out}/standing-contacts", f"{out}/standing-outcomes")
    assert spark.read.parquet(f"{out}/standing-contacts").count() == r.contacts.count()
    assert os.path.isdir(root)
    assert leftovers() == before


def test_panel_texts_do_not_depend_on_the_arrow_batch_size(spark):
    """The same panels whether pages reach the parser in one batch or in many small ones."""
    from mailtrail.operators.landing import selector_text

    pages = Tables.read(spark, scale_dir("sf0.01")).landing_pages
    whole = sorted(map(tuple, selector_text(pages).collect()))
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(16 * 1024))
    try:
        small = sorted(map(tuple, selector_text(pages).collect()))
    finally:
        spark.conf.set(key, before)
    assert whole and small == whole


def test_pages_without_panels_give_no_rows(spark):
    """Batches whose pages hold no contact panel (markup made up for the test) yield nothing, without error."""
    from mailtrail.operators.landing import selector_text

    pages = spark.createDataFrame(
        [(1, "<html><body><p>no panel</p></body></html>"), (2, "<div class='other'>x</div>"), (3, "")],
        "capture_id long, html string",
    ).repartition(3)
    assert selector_text(pages).collect() == []


def test_panel_prefilter_keeps_every_page_the_parser_reads(spark):
    """Pages (markup made up for the test) whose class names are written with character references
    or where one class name is absent: the JVM prefilter must not change what the parser finds."""
    from mailtrail.functions.html import select_texts
    from mailtrail.operators.landing import selector_text

    span = '<span class="anchor-text">a@b.org</span>'
    markup = [
        f'<div class="e-address">{span}</div>',
        f'<div class="e&#45;address">{span}</div>',
        f"<div CLASS='x e&#x2d;address'>{span}</div>",
        f'<div class=e&#45;address>{span}</div>',
        f'<div class="a>b e&#45;address">{span}</div>',
        '<div class="e-address"><span class="anchor&#45;text">c@d.org</span></div>',
        '<div class="e-address"><span class="other">no</span></div>',
        f"<p>{span}</p>",
        "<p>nothing &amp; more</p>",
    ]
    pages = spark.createDataFrame(list(enumerate(markup)), "capture_id long, html string")
    got = sorted(tuple(r) for r in selector_text(pages).collect())
    want = sorted(
        (i, n, t) for i, m in enumerate(markup) for n, t in enumerate(select_texts(m, "e-address", "anchor-text"), start=1)
    )
    assert got == want and len(want) == 6


def _arriving_files(folder: str, table: str, src: str, parts: int = 4):
    """The table split, in its own row order, into ``parts`` files; a slice of the first is shipped
    again inside the last."""
    import pyarrow as pa

    data = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    n = data.num_rows
    cuts = [i * n // parts for i in range(parts)] + [n]
    pieces = [data.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    pieces[-1] = pa.concat_tables([pieces[-1], pieces[0].slice(0, 50)])
    os.makedirs(src)
    for i, p in enumerate(pieces):
        yield lambda i=i, p=p: pq.write_table(p, os.path.join(src, f"part{i}.parquet"))


def test_hourly_fetch_counts_survive_a_restart(spark):
    from mailtrail.plans.report_sql import WINDOWED_FETCH_COUNTS_SQL
    from mailtrail.streaming.contacts_stream import hourly_fetch_counts, start_hourly_fetch_counts

    folder = scale_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = (os.path.join(work, d) for d in ("fetches", "out", "ckpt"))
    writes = list(_arriving_files(folder, "fetch_log", src))
    for w in writes[:2]:
        w()
    start_hourly_fetch_counts(spark, src, out, ckpt).awaitTermination()
    first = hourly_fetch_counts(spark, out).agg(F.sum("attempts")).first()[0]
    for w in writes[2:]:
        w()
    start_hourly_fetch_counts(spark, src, out, ckpt).awaitTermination()
    got = spark_rows(hourly_fetch_counts(spark, out))
    want = duck_rows(duck(folder), WINDOWED_FETCH_COUNTS_SQL)
    assert 0 < first < sum(r[2] for r in got)
    assert got == want


def test_first_sightings_survive_a_restart(spark):
    from mailtrail.plans.report_sql import STREAM_DEDUP_CONTACTS_SQL
    from mailtrail.streaming.contacts_stream import first_sightings, start_first_sightings

    folder = scale_dir("sf0.01")
    t = Tables.read(spark, folder)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = (os.path.join(work, d) for d in ("pages", "out", "ckpt"))
    writes = list(_arriving_files(folder, "pdf_pages", src))
    for w in writes[:2]:
        w()
    start_first_sightings(spark, t, src, out, ckpt).awaitTermination()
    first = first_sightings(spark, out).count()
    for w in writes[2:]:
        w()
    start_first_sightings(spark, t, src, out, ckpt).awaitTermination()
    got = spark_rows(first_sightings(spark, out))
    want = duck_rows(duck(folder), STREAM_DEDUP_CONTACTS_SQL)
    assert 0 < first < len(got)
    assert got == want
    # The written folder itself repeats a pair only for an earlier page that came late, or one of over a week later.
    times = defaultdict(list)
    for r in spark.read.parquet(out).orderBy("batch_id").collect():
        times[r.key, r.address].append(r.first_seen)
    assert all(b < a or b - a > timedelta(weeks=1) for seen in times.values() for a, b in zip(seen, seen[1:]))
    # The same pages once more: nothing is written.
    rows = spark.read.parquet(out).count()
    pq.write_table(pq.read_table(os.path.join(folder, "pdf_pages.parquet")), os.path.join(src, "again.parquet"))
    start_first_sightings(spark, t, src, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == rows


def test_location_candidates_read_only_string_links(spark):
    """oa_locations entries of made-up bodies: odd entries give no link, never an error."""
    from mailtrail.operators.metadata import location_candidates
    from mailtrail.sources.tables import OA_METADATA

    t0 = datetime(2026, 1, 5)
    locs = '[{"url_for_pdf": 5, "url": "https://a.example/x"}, null, 3, {"url_for_pdf": "", "url": ""}, ' \
           '{"url_for_pdf": "https://a.example/p.pdf", "host_type": "repository"}]'
    meta = spark.createDataFrame(
        [
            (1, "10.1000/a", t0, 200, '{"oa_locations": ' + locs + "}"),
            (2, "10.1000/b", t0, 200, '{"oa_locations": "not a list"}'),
            (3, "10.1000/c", t0, 404, '{"oa_locations": [{"url": "https://a.example/y"}]}'),
            (4, "10.1000/d", t0, 200, "not json"),
        ],
        OA_METADATA,
    )
    got = sorted(tuple(r) for r in location_candidates(meta).collect())
    assert got == [
        (1, 1, "https://a.example/x", None),
        (1, 2, None, None),
        (1, 3, None, None),
        (1, 4, None, None),
        (1, 5, "https://a.example/p.pdf", "repository"),
    ]
