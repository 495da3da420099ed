"""Contact extraction over arriving page texts, with restart from a checkpoint.

Page files land in a folder; a file stream picks them up. The sheet, the metadata and the fetch
log are static: the lines whose deciding fetch is a PDF response are computed once, written as a
small table, and joined to every micro-batch (stream-static join on fetch_id).

Guarantees:
* append-only output, exactly once: every micro-batch has a folder of its own, which a replay after a
  restart writes anew, and the checkpoint records source offsets;
* pages delivered twice count once: each micro-batch leaves out the contacts that earlier ones
  wrote. The output itself is the memory, so there is no state and no limit on lateness. It is laid
  out by the week of extraction, which a page keeps when it is delivered again, and a micro-batch
  reads only the weeks of its own pages;
* late pages count, however late.

A page counts when it arrives, so a document with a failed page still gives the rows of its
other pages (unlike the batch job, which waits for the whole document).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailtrail.functions.emails import find_emails
from mailtrail.operators.contacts import CONTACT_COLUMNS, CONTACTS, origin_label
from mailtrail.operators.fetches import response_word
from mailtrail.operators.metadata import DEFAULT_NEEDLE
from mailtrail.operators.outcomes import PDF_STATUSES, decide_items
from mailtrail.session import scratch_path
from mailtrail.sources import FETCH_LOG, PDF_PAGES, Tables

#: Longer than the four days that fetch rows may come late: the watermark also cuts what is exactly as late as it.
DEFAULT_LATENESS = "5 days"
#: What makes a contact row: no two pages or matches share these.
ROW_KEY = ["entry_id", "fetch_id", "page_no", "match_no"]
SIGHTINGS = "key string, address string, first_seen timestamp"


def file_stream(spark: SparkSession, folder: str, schema, glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder``, reading the files whose names match ``glob``.

    ``folder`` may also be a single file. The recursive lookup allows that: without it the stream takes its
    path as the root of a partitioned table, which has to be a folder.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _table_path(data_dir: str, name: str) -> str:
    """Where an input table lies: one file, or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def pdf_items(t: Tables, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """entry_id, key, fetch_id, origin of lines whose deciding fetch is a PDF response.

    Decided without the page texts (those arrive on the stream), so a failed page does not remove
    the line here.
    """
    spark = t.doi_list.sparkSession
    no_pages = spark.createDataFrame([], PDF_PAGES)
    items = decide_items(t.doi_list, t.oa_metadata, t.fetch_log, no_pages, needle)
    return items.where(F.col("status").isin(*PDF_STATUSES)).select(
        "entry_id", "key", F.col("deciding_fetch_id").alias("fetch_id"), origin_label().alias("origin")
    )


def _static_items(t: Tables, needle: str) -> DataFrame:
    items = pdf_items(t, needle)
    path = scratch_path(t.doi_list.sparkSession, "stream-items")
    items.write.parquet(path)
    return t.doi_list.sparkSession.read.schema(items.schema).parquet(path)


def stream_matches(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Match rows of arriving pages of PDF items, extracted_at kept; a re-delivered page gives them again."""
    fresh = pages.where(F.col("error").isNull())
    # Outer form plus a position filter: same rows, and no inferred size filter that would run
    # the pattern again before the explode.
    m = (
        fresh.select(
            "fetch_id", "page_no", "extracted_at", F.posexplode_outer(find_emails(F.col("text"))).alias("_pos", "email")
        )
        .where(F.col("_pos").isNotNull())
        .withColumn("match_no", (F.col("_pos") + 1).cast("int"))
    )
    return m.join(items, "fetch_id", "inner")


def start_contact_stream(
    spark: SparkSession,
    t: Tables,
    pages_folder: str,
    output_path: str,
    checkpoint_path: str,
    glob: str = "*.parquet",
    needle: str = DEFAULT_NEEDLE,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the append-only contact stream into a Parquet folder."""
    pages = file_stream(spark, pages_folder, PDF_PAGES, glob)
    rows = stream_matches(pages, _static_items(t, needle)).select(*CONTACT_COLUMNS, _week("extracted_at").alias("week"))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(ROW_KEY).persist()
        earlier = _earlier_rows(new, output_path, batch_id, CONTACTS)
        _batch_writer(output_path, "week")(new.join(earlier, ROW_KEY, "left_anti"), batch_id)
        new.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def contact_extraction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the contact stream over the folder's page table until caught up; return the sink's rows."""
    t = Tables.read(spark, data_dir)
    out, ckpt = scratch_path(spark, "stream-contacts"), scratch_path(spark, "stream-contacts-ckpt")
    q = start_contact_stream(spark, t, _table_path(data_dir, "pdf_pages"), out, ckpt, glob="*")
    q.awaitTermination()
    return spark.read.schema(CONTACTS).parquet(out).select(*CONTACT_COLUMNS)


def _week(time: str) -> Column:
    """Weeks since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / (7 * 24 * 3600)).cast("int")


def _earlier_rows(new: DataFrame, path: str, batch_id: int, schema: str, reach: int = 0) -> DataFrame:
    """What earlier micro-batches wrote for the weeks of ``new``, and for ``reach`` weeks around each."""
    spark = new.sparkSession
    if not batch_id:
        return spark.createDataFrame([], schema)
    weeks = {r.week + d for r in new.select("week").distinct().collect() for d in range(-reach, reach + 1)}
    written = spark.read.schema(f"{schema}, batch_id long, week int").parquet(path)
    return written.where((F.col("batch_id") < batch_id) & F.col("week").isin(weeks)).drop("batch_id", "week")


def _batch_writer(path: str, *parts: str):
    def write(df: DataFrame, batch_id: int) -> None:
        # Few files for each part, however many tasks hold its rows; a large part is still split.
        rows = df.hint("rebalance", *parts) if parts else df
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        rows.write.mode("overwrite").partitionBy(*parts).parquet(f"{path}/batch_id={batch_id}")

    return write


def start_first_sightings(
    spark: SparkSession,
    t: Tables,
    pages_folder: str,
    output_path: str,
    checkpoint_path: str,
    glob: str = "*.parquet",
    needle: str = DEFAULT_NEEDLE,
) -> StreamingQuery:
    """Stream of (key, address, first_seen): each pair once, when its first page comes.

    A micro-batch leaves out the pairs that earlier ones wrote. It looks for them in the weeks next to
    its own pages only, since the pages of a document are extracted together, so what it has to read
    does not grow with the age of the stream. A pair is written again only when a late page is from
    before its first sighting, with the earlier time, or when its pages lie over a week apart. No page
    is dropped for being late, and ``first_sightings`` settles both cases by the smallest time.
    """
    pages = file_stream(spark, pages_folder, PDF_PAGES, glob)
    m = stream_matches(pages, _static_items(t, needle)).select("key", F.lower(F.col("email")).alias("address"), "extracted_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("key", "address").agg(F.min("extracted_at").alias("first_seen"))
        new = new.withColumn("week", _week("first_seen")).persist()
        earlier = _earlier_rows(new, output_path, batch_id, SIGHTINGS, reach=1)
        known = earlier.groupBy("key", "address").agg(F.min("first_seen").alias("known"))
        news = new.join(known, ["key", "address"], "left").where("known is null or first_seen < known").drop("known")
        _batch_writer(output_path, "week")(news, batch_id)
        new.unpersist()

    return (
        m.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def first_sightings(spark: SparkSession, output_path: str) -> DataFrame:
    """key, address, first_seen from the stream's output, the earliest time where a late page gave a new one."""
    return spark.read.schema(SIGHTINGS).parquet(output_path).groupBy("key", "address").agg(F.min("first_seen").alias("first_seen"))


def stream_dedup_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables.read(spark, data_dir)
    out, ckpt = scratch_path(spark, "first-seen"), scratch_path(spark, "first-seen-ckpt")
    start_first_sightings(spark, t, _table_path(data_dir, "pdf_pages"), out, ckpt, glob="*").awaitTermination()
    return first_sightings(spark, out)


def start_hourly_fetch_counts(
    spark: SparkSession,
    fetch_folder: str,
    output_path: str,
    checkpoint_path: str,
    glob: str = "*.parquet",
    lateness: str = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Attempts per (UTC hour of started_at, response word), copies counted once, late rows kept."""
    f = file_stream(spark, fetch_folder, FETCH_LOG, glob)
    deduped = f.withWatermark("started_at", lateness).dropDuplicatesWithinWatermark(["fetch_id"])
    agg = deduped.groupBy(
        F.window("started_at", "1 hour"), response_word(F.col("status"), F.col("content_type")).alias("word")
    ).agg(F.count(F.lit(1)).alias("attempts"))
    return (
        agg.select(F.col("window.start").alias("window_start"), "word", "attempts")
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_batch_writer(output_path))
        .trigger(availableNow=True)
        .start()
    )


def hourly_fetch_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """window_start, word, attempts: the latest update of every group (updates carry running totals)."""
    g = spark.read.parquet(output_path).groupBy("window_start", "word").agg(
        F.max_by("attempts", "batch_id").alias("attempts")
    )
    return g


def windowed_fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = scratch_path(spark, "hourly-fetches"), scratch_path(spark, "hourly-fetches-ckpt")
    start_hourly_fetch_counts(spark, _table_path(data_dir, "fetch_log"), out, ckpt, glob="*").awaitTermination()
    return hourly_fetch_counts(spark, out)


__all__ = [
    "contact_extraction_stream",
    "stream_dedup_contacts",
    "windowed_fetch_counts",
    "start_contact_stream",
    "start_first_sightings",
    "start_hourly_fetch_counts",
]
