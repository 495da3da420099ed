"""Tables stored as several part files, and documents with very many pages. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mailtrail.operators.pages import document_pages
from mailtrail.sources.tables import DOI_LIST, FETCH_LOG, LANDING_PAGES, OA_METADATA, PDF_PAGES
from mailtrail.streaming import contacts_stream as ST

T0 = datetime(2026, 1, 5)
URL = "https://x.example/p.pdf"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One article whose document has two pages, each in a part file of its own."""
    tables = {
        "doi_list": (DOI_LIST, [(1, "10.1000/a", None, None, "s", T0)]),
        "oa_metadata": (OA_METADATA, [(11, "10.1000/a", T0, 200, '{"publisher": "Acme", "best_oa_location": {"url_for_pdf": "%s"}}' % URL)]),
        "fetch_log": (FETCH_LOG, [(i, "10.1000/a", 1, u, u, 200, "application/pdf", None, T0, T0, T0, 10) for i, u in ((21, URL), (22, URL + "?2"))]),
        "pdf_pages": (PDF_PAGES, [(21, 1, "a@x.example", None, T0), (21, 2, "A@x.example b@x.example", None, T0)]),
        "landing_pages": (LANDING_PAGES, []),
    }
    base = str(tmp_path_factory.mktemp("tables"))
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).repartitionByRange(2, schema[0].name, schema[1].name).write.parquet(f"{base}/{name}.parquet")
    return base


def test_contact_stream_reads_part_files(spark, folder):
    got = {(r.page_no, r.match_no, r.email) for r in ST.contact_extraction_stream(spark, folder).collect()}
    assert got == {(1, 1, "a@x.example"), (2, 1, "A@x.example"), (2, 2, "b@x.example")}


def test_first_sightings_read_part_files(spark, folder):
    got = sorted(tuple(r) for r in ST.stream_dedup_contacts(spark, folder).collect())
    assert got == [("10.1000/a", "a@x.example", T0), ("10.1000/a", "b@x.example", T0)]


def test_hourly_counts_read_part_files(spark, folder):
    assert [tuple(r) for r in ST.windowed_fetch_counts(spark, folder).collect()] == [(T0, "pdf", 2)]


def test_pages_of_a_long_document_are_spread(spark):
    n = 20000
    pages = spark.range(n).select(
        F.lit(1).cast("long").alias("fetch_id"), F.col("id").cast("int").alias("page_no"), F.lit("t").alias("text"),
        F.lit(None).cast("string").alias("error"), F.lit(T0).alias("extracted_at"),
    )
    pages = pages.union(pages.where("page_no < 100")).union(spark.createDataFrame([(2, None, None, "e", T0)], PDF_PAGES))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = document_pages(pages).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [tuple(r)[:5] for r in rows if r.fetch_id == 2] == [(2, None, "", True, 1)]
    long = [r for r in rows if r.fetch_id == 1]
    assert sorted(r.page_no for r in long) == list(range(n)) and {r.n_pages for r in long} == {n}
    assert max(sum(r.task == t for r in long) for t in {r.task for r in long}) < n / 2
