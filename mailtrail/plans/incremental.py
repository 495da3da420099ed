"""Incremental processing of the key sheet: batches of added lines merged into standing tables.

The standing contacts and outcome tables are Parquet folders partitioned by the UTC day the line
was added to the sheet (``added_day``). A line always falls in the same day partition, whatever
the batch cuts, so a batch only touches the partitions of its own lines:

1. process the batch's lines (outcomes and contacts depend only on each line's key, so a line
   gives the same rows in any batch);
2. for each touched day, the new content is the day's existing rows of other lines plus the
   batch's rows: a reprocessed line replaces its earlier rows, never adds to them;
   A day that had rows and has none left gets one row without entry_id, so that it is overwritten
   too; ``standing_table`` leaves these marks out;
3. write that content to a staging folder, then overwrite exactly those day partitions of the
   target (dynamic partition overwrite). Rerunning a batch rewrites the same content: a no-op.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail.functions.times import utc_date
from mailtrail.operators import contacts as C
from mailtrail.operators import outcomes as O
from mailtrail.operators import pages as P
from mailtrail.operators.metadata import DEFAULT_NEEDLE
from mailtrail.operators.sheet import sheet_keys
from mailtrail.plans.jobs import materialize
from mailtrail.session import Scratch, scratch_path
from mailtrail.sources import Tables

PARTITION = "added_day"


def standing_page_facts(spark: SparkSession, pdf_pages: DataFrame, path: str) -> DataFrame:
    """The facts of every page from the standing table at ``path``, which is first extended by new pages.

    A page is searched for addresses once, in the run that first sees it. New pages are told by their ids;
    then only pages from the earliest new one's extraction time on are read whole, and their texts
    stay out of the shuffle. A run that finds no new page reads no text.
    """
    page = ["fetch_id", "page_no"]
    if not _exists(spark, path):
        P.page_facts(pdf_pages).write.parquet(path)
    else:
        known = spark.read.parquet(path).select(*page)
        new = pdf_pages.select(*page, "extracted_at").join(known, page, "left_anti")
        since = new.agg(F.min("extracted_at")).first()[0]
        if since is not None:
            recent = P.page_facts(pdf_pages.where(F.col("extracted_at") >= F.lit(since)))
            recent.join(known, page, "left_anti").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def process_lines(
    t: Tables,
    lines: DataFrame,
    needle: str = DEFAULT_NEEDLE,
    scratch: Scratch | None = None,
    page_facts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(contacts, outcomes) of the sheet lines in ``lines``, both with the line's added_day.

    Only the page facts of the batch's deciding fetches are kept. ``page_facts`` are those of all pages,
    such as ``standing_page_facts``; without them the pages are searched here, on the map side, and the
    narrow facts are semi-joined on the fetch ids, so no page text is shuffled. The batch's item decisions and page facts (narrow: ids, flags, match arrays) are written once
    below the checkpoint folder, so both outputs and both merges read them instead of deciding
    and matching again.
    """
    sheet = t.doi_list.join(lines.select("entry_id"), "entry_id", "left_semi")
    days = sheet.select("entry_id", utc_date(F.col("added_at")).alias(PARTITION))
    # Lookups and fetches of the batch's keys only: a batch parses and decides its own share of
    # the metadata, not the whole history. The semi-join shuffles on doi, which the grouping by
    # doi that follows reuses.
    keys = sheet_keys(sheet).where(F.col("key").isNotNull()).select(F.col("key").alias("doi")).distinct()
    meta = t.oa_metadata.join(keys, "doi", "left_semi")
    fetches = t.fetch_log.join(keys, "doi", "left_semi")
    decided = O.decide_items(sheet, meta, fetches, t.pdf_pages, needle).join(days, "entry_id")
    items = materialize(decided, "batch-items", scratch)
    fetch_ids = items.where(F.col("deciding_fetch_id").isNotNull()).select(F.col("deciding_fetch_id").alias("fetch_id"))
    if page_facts is None:
        own = P.page_facts(t.pdf_pages, fetch_ids)
    else:
        own = page_facts.join(fetch_ids.distinct(), "fetch_id", "left_semi")
    facts = materialize(own, "batch-page-facts", scratch)
    contacts = C.document_contacts(items, facts).join(items.select("entry_id", PARTITION), "entry_id", "inner")
    outcomes = O.with_email_counts(items, facts).select(*O.OUTCOME_COLUMNS, PARTITION)
    return contacts, outcomes


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def merge_into(
    spark: SparkSession, rows: DataFrame, batch_ids: DataFrame, target: str, scratch: Scratch | None = None
) -> None:
    """Replace the rows of the batch's lines in ``target``, touching only the batch's day partitions."""
    # Every row of the batch belongs to one of its lines, so the lines alone name the touched days.
    touched = batch_ids.select(PARTITION).distinct()
    new = rows
    if _exists(spark, target):
        current = spark.read.schema(rows.schema).parquet(target).join(touched, PARTITION, "left_semi")
        keep = current.where(F.col("entry_id").isNotNull()).join(batch_ids.select("entry_id"), "entry_id", "left_anti")
        new = keep.unionByName(rows)
        emptied = current.select(PARTITION).distinct().join(new.select(PARTITION), PARTITION, "left_anti")
        new = new.unionByName(emptied, allowMissingColumns=True)
    staging = scratch.path("merge-staging") if scratch is not None else scratch_path(spark, "merge-staging")
    # Range-partitioned on (day, line): each task writes one or a few neighbouring days, so the
    # file count stays near tasks + days, and a day holding a third of the lines still spans many
    # tasks (a hash on the day alone would put it into one).
    new.repartitionByRange(PARTITION, "entry_id").write.partitionBy(PARTITION).parquet(staging)
    (
        spark.read.schema(rows.schema).parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(target)
    )


def standing_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a standing table, in the columns of the DDL string ``schema``; none if it is empty."""
    rows = spark.read.schema(f"{schema}, {PARTITION} date").parquet(path)
    return rows.where(F.col("entry_id").isNotNull()).drop(PARTITION)


def run_batch_increment(
    spark: SparkSession,
    t: Tables,
    start: datetime | None,
    end: datetime | None,
    contacts_path: str,
    outcomes_path: str,
    needle: str = DEFAULT_NEEDLE,
    facts_path: str | None = None,
) -> None:
    """Process the sheet lines with start <= added_at < end and merge them into the standing tables.

    With ``facts_path``, page facts are kept in a standing table too, so each page is searched only once.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("added_at") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("added_at") < F.lit(end))
    lines = t.doi_list.where(cond).select("entry_id", utc_date(F.col("added_at")).alias(PARTITION))
    with Scratch(spark) as scratch:
        facts = standing_page_facts(spark, t.pdf_pages, facts_path) if facts_path else None
        contacts, outcomes = process_lines(t, lines, needle, scratch, facts)
        merge_into(spark, outcomes, lines, outcomes_path, scratch)
        merge_into(spark, contacts, lines, contacts_path, scratch)


def batch_bounds(cuts: list[datetime]) -> list[tuple[datetime | None, datetime | None]]:
    """[(None, c1), (c1, c2), ..., (cn, None)]: consecutive batches covering every instant."""
    edges: list[datetime | None] = [None, *sorted(cuts), None]
    return list(zip(edges[:-1], edges[1:]))


def sheet_thirds(doi_list: DataFrame) -> list[datetime]:
    """Two added_at instants splitting the sheet into three batches of about equal size."""
    q = doi_list.agg(F.percentile_approx(F.unix_micros(F.col("added_at")), [1 / 3, 2 / 3], 1000).alias("q")).first()
    return [datetime.fromtimestamp(v / 1e6, timezone.utc) for v in (q["q"] or [])]


def incremental_contacts_merge(spark: SparkSession, data_dir: str, cuts: list[datetime] | None = None) -> DataFrame:
    """Run every batch, then the last batch once more, and return the standing contacts table."""
    t = Tables.read(spark, data_dir)
    cuts = sheet_thirds(t.doi_list) if cuts is None else cuts
    contacts_path, outcomes_path = scratch_path(spark, "standing-contacts"), scratch_path(spark, "standing-outcomes")
    facts_path = scratch_path(spark, "standing-page-facts")
    bounds = batch_bounds(cuts)
    for start, end in bounds + bounds[-1:]:
        run_batch_increment(spark, t, start, end, contacts_path, outcomes_path, facts_path=facts_path)
    return standing_table(spark, contacts_path, C.CONTACTS)
