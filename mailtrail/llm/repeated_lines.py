"""Removal of lines that many documents repeat.

Lines are compared by a 128-bit hash of their trimmed, lower-case form. The hashes are
range-partitioned and sorted with document and position as secondary order, so the occurrences of a
line stream by with the document that keeps it first; a line that stands in a large share of all
documents is spread over many partitions, each of which passes on one row for it. Texts are not
part of this: the result is one bitmap per document, run-length compressed, saying which lines stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.llm.spread import join_spread
from mailtrail.llm.stored import stored

BLANKS = "\x20\t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5


def lines_of(text: str) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keep_bitmaps(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """doc_id, _text, dropped, gone for each document of ``docs`` (doc_id, text) that loses lines.

    A line of at least ``least_length`` characters that stands in at least ``least_documents`` documents
    stays only in the one with the largest doc_id. ``gone`` is the bitmap of dropped lines as runs
    (first and last line, from 0); ``dropped`` counts them. ``_text`` is a hash of the text, so rows
    that share a doc_id are told apart; rows that share both are one document.
    """
    key = F.translate(F.trim("line", F.lit(BLANKS)), UPPER, LOWER)
    whole = docs.select("doc_id", F.xxhash64("text").alias("_text"), lines_of("text").alias("lines"))
    lines = whole.select("doc_id", "_text", F.posexplode("lines").alias("pos", "line"))
    # The line's own length bounds its key's, so short lines go before anything is computed.
    found = lines.where(F.length("line") >= least_length).withColumn("key", key).where(F.length("key") >= least_length)
    hashes = found.select(F.xxhash64("key").alias("a"), F.xxhash64(F.lit("line"), "key").alias("b"), "doc_id", "_text", "pos")
    hashes = stored(hashes, "line-hashes")
    order = ["a", "b", F.col("doc_id").desc(), "_text"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    streamed = hashes.repartitionByRange(parts, *order).sortWithinPartitions(*order, "pos")
    held = streamed.groupBy("a", "b", "doc_id", "_text").agg(F.collect_list("pos").alias("places"))
    held = stored(held, "line-places")
    first = held.groupBy("a", "b").agg(F.max("doc_id").alias("keeps"), F.count(F.lit(1)).alias("documents"))
    common = first.where(F.col("documents") >= least_documents).select("a", "b", "keeps")
    lost = join_spread(held, common, ["a", "b"], "doc_id").where(~F.col("doc_id").eqNullSafe(F.col("keeps")))
    documents = lost.groupBy("doc_id", "_text").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("gone"))
    return documents.select("doc_id", "_text", F.size("gone").cast("long").alias("dropped"), _runs("gone").alias("gone"))


def _runs(gone: str) -> Column:
    """The runs of consecutive numbers in an ascending array of positions."""
    at = F.col(gone)
    starts = F.filter(gone, lambda p, i: (i == 0) | (F.get(at, i - 1) != p - 1))
    ends = F.filter(gone, lambda p, i: F.coalesce(F.get(at, i + 1) != p + 1, F.lit(True)))
    return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def kept_lines(lines: str, gone: str) -> Column:
    """The lines outside the runs ``gone`` (null: all lines)."""
    n, runs = F.size(lines), F.col(gone)

    def between(i):
        start = F.coalesce(F.get(runs, i - 1)["last"] + 1, F.lit(0))
        return F.slice(lines, start + 1, F.coalesce(F.get(runs, i)["first"], n) - start)

    parts = F.transform(F.sequence(F.lit(0), F.size(gone)), between)
    return F.when(F.col(gone).isNull(), F.col(lines)).otherwise(F.flatten(parts))


def drop_repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` with _lines (array of kept lines), _n_lines and _n_dropped (longs) after its own columns."""
    maps = keep_bitmaps(docs, least_length, least_documents).alias("m")
    rows = docs.withColumn("_hash", F.xxhash64("text")).alias("d")
    joined = rows.join(maps, F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("d._hash") == F.col("m._text")), "left")
    split = joined.select("d.*", lines_of("d.text").alias("_all"), F.col("m.gone").alias("_gone"), F.coalesce("m.dropped", F.lit(0)).alias("_n_dropped"))
    return split.select(*docs.columns, kept_lines("_all", "_gone").alias("_lines"), F.size("_all").cast("long").alias("_n_lines"), "_n_dropped")
