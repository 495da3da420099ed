"""Rows that once went missing, stayed behind, or landed in one task."""

from __future__ import annotations

import csv
import datetime as dt
import glob

from pyspark.sql import functions as F

from mailtrail.functions.html import select_texts
from mailtrail.functions.metadata import is_object, parse_body, string_field
from mailtrail.operators.graph import connected_components
from mailtrail.operators.joins import left_join_spread
from mailtrail.operators.landing import failed_landing_pages, selector_text
from mailtrail.plans.incremental import PARTITION, merge_into, standing_table
from mailtrail.plans.jobs import CSV_HEADER, write_contacts_sheet


def test_only_whole_json_objects_parse(spark):
    bodies = {
        '{"publisher":"x"}': "x", ' {"publisher":"x"}\n': "x", '{"publisher":"x","publisher":"y"}': "y", '{"publisher":"x"} trailing': None,
        '{"publisher":"x"}{"publisher":"y"}': None, '{"publisher":"x"},{"publisher":"y"}': None, '["x"]': None, '{"publisher":"x': None, "": None, "3": None,
    }
    v = parse_body(F.col("body"))
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.p if r.ok else None for r in df.select("body", is_object(v).alias("ok"), string_field(v, "$.publisher").alias("p")).collect()}
    assert got == bodies


def test_a_day_without_rows_loses_its_old_ones(spark, tmp_path):
    day, target = dt.date(2026, 1, 5), str(tmp_path / "standing")
    lines = spark.createDataFrame([(1, day)], f"entry_id long, {PARTITION} date")
    rows = spark.createDataFrame([(1, "a@b.org", day)], f"entry_id long, email string, {PARTITION} date")
    merge_into(spark, rows, lines, target)
    assert standing_table(spark, target, "entry_id long, email string").count() == 1
    for _ in range(2):
        merge_into(spark, rows.limit(0), lines, target)
        assert standing_table(spark, target, "entry_id long, email string").count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.component, r["count"]) for r in connected_components(links, "a", "b").groupBy("component").count().collect()} == {(0, 301)}


def test_unknown_marked_sections_do_not_lose_panels(spark):
    page = '<![foo[x]]><div class="e-address"><span class="anchor-text">a@b.org</span></div>'
    assert select_texts(page) == ["a@b.org"]
    df = spark.createDataFrame([(1, page)], "capture_id long, html string")
    assert selector_text(df).count() == 1 and failed_landing_pages(df).count() == 0


def test_null_keys_are_spread(spark):
    left = spark.range(20000).select("id", F.when(F.col("id") % 10 == 0, F.col("id")).alias("k"))
    right = spark.range(20000).select(F.col("id").alias("r"), F.lit(1).alias("v"))
    joined = left_join_spread(left.hint("merge"), right, "k", "r", "id")
    assert joined.where("v = 1").count() == 2000 and joined.count() == 20000
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = left_join_spread(left.hint("merge"), right, "k", "r", "id").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(r["count"] for r in sizes) < 2 * 20000 / len(sizes)


def test_sheet_reads_back_with_quotes(spark, tmp_path):
    out = str(tmp_path / "sheet")
    write_contacts_sheet(spark.createDataFrame([("a@b.org", "o", '10.1/a"b,c')], "email string, origin string, item string").coalesce(1), out)
    with open(glob.glob(f"{out}/*.csv")[0], encoding="utf-8") as f:
        assert list(csv.reader(f)) == [[*CSV_HEADER], ["a@b.org", "o", '10.1/a"b,c']]
