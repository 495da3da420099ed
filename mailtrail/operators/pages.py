"""Page texts of fetched PDFs: page sequences, page-failure rules, e-mail matches and counts.

The text column is the widest data in the workload, so it never enters a shuffle: the pattern
runs on the map side right after the scan, and only the narrow result (ids, flags, the array of
matches) is de-duplicated and aggregated. Pages delivered twice are identical rows, so
de-duplicating on (fetch_id, page_no) is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.emails import find_emails


def page_facts(pdf_pages: DataFrame, fetch_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct (fetch_id, page_no): failed, blank, emails (array).

    Pages delivered twice are identical rows, so their facts are identical too and a plain
    ``distinct`` over the narrow facts removes the copies: a hash aggregate with map-side
    combining, keyed by every column, so the many pages of the hot proceedings volume spread
    over all tasks.

    With ``fetch_ids`` (a frame with a fetch_id column) only those documents' pages are kept. The
    filter is a semi-join on the narrow facts, after the pattern ran on the map side, so page
    texts never enter its shuffle (and a small id set is broadcast).
    """
    text = F.col("text")
    facts = pdf_pages.select(
        "fetch_id",
        "page_no",
        F.col("error").isNotNull().alias("failed"),
        (text.isNull() | (text == "")).alias("blank"),
        find_emails(text).alias("emails"),
    )
    if fetch_ids is not None:
        facts = facts.join(fetch_ids.select("fetch_id").distinct(), "fetch_id", "left_semi")
    return facts.distinct()


def document_stats(facts: DataFrame) -> DataFrame:
    """Per fetch_id: n_pages, empty_pages, has_failed, first_failed_page, n_emails (partial + final aggregate)."""
    return facts.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("blank")).alias("empty_pages"),
        F.bool_or("failed").alias("has_failed"),
        F.min(F.when(F.col("failed"), F.col("page_no"))).alias("first_failed_page"),
        F.sum(F.size("emails")).cast("long").alias("n_emails"),
    )


#: Pages of a document that stay together in a shuffle, as a power of two: 64.
BLOCK_BITS = 6


def document_pages(pdf_pages: DataFrame) -> DataFrame:
    """fetch_id, page_no, text ('' when null), failed, n_pages; page numbers kept as given.

    Texts are exchanged once, by document and block of pages, so a volume with very many pages is
    spread over the tasks. Copies meet in one task, and the page count, worked out from the narrow
    columns, is joined on the same two columns.
    """
    block = F.coalesce(F.shiftright("page_no", BLOCK_BITS), F.lit(0))
    # Partitioned before the de-duplication, which then sorts each page text once, instead of once
    # more on the map side before the exchange.
    pages = pdf_pages.withColumn("_block", block).repartition("fetch_id", "_block").dropDuplicates(["fetch_id", "_block", "page_no"])
    blocks = pdf_pages.select("fetch_id", "page_no").distinct().groupBy("fetch_id", block.alias("_block")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    counts = blocks.join(blocks.groupBy("fetch_id").agg(F.sum("_n").alias("n_pages")), "fetch_id").drop("_n")
    return pages.join(counts, ["fetch_id", "_block"]).select(
        "fetch_id", "page_no", F.coalesce(F.col("text"), F.lit("")).alias("text"), F.col("error").isNotNull().alias("failed"), "n_pages"
    )


def page_error_drop(pdf_pages: DataFrame) -> DataFrame:
    """Distinct (fetch_id, page_no) of documents none of whose pages failed."""
    pages = pdf_pages.select("fetch_id", "page_no", F.col("error").isNotNull().alias("failed"))
    failed_docs = pages.where("failed").select("fetch_id").distinct()
    return pages.select("fetch_id", "page_no").distinct().join(failed_docs, "fetch_id", "left_anti")


def page_error_partial(pdf_pages: DataFrame) -> DataFrame:
    """Distinct (fetch_id, page_no) before the first failed page of each document (all when none failed)."""
    pages = pdf_pages.select("fetch_id", "page_no", F.col("error").isNotNull().alias("failed"))
    first_bad = pages.where("failed").groupBy("fetch_id").agg(F.min("page_no").alias("_bad"))
    kept = pages.select("fetch_id", "page_no").distinct().join(first_bad, "fetch_id", "left")
    return kept.where(F.col("_bad").isNull() | (F.col("page_no") < F.col("_bad"))).select("fetch_id", "page_no")


def matches(facts: DataFrame) -> DataFrame:
    """fetch_id, page_no, match_no (1-based within the page), email: one row per match, duplicates kept.

    The outer form plus a null filter gives the same rows as a plain explode, but leaves the
    optimizer no ``size(emails) > 0`` filter to infer and push below the projection, where it
    would run the pattern a second and third time on every page.
    """
    exploded = facts.select("fetch_id", "page_no", F.posexplode_outer("emails").alias("_pos", "email"))
    return exploded.where(F.col("_pos").isNotNull()).select(
        "fetch_id", "page_no", (F.col("_pos") + 1).cast("int").alias("match_no"), "email"
    )


def extract_emails(pdf_pages: DataFrame) -> DataFrame:
    """Every e-mail match of every distinct page, in order."""
    return matches(page_facts(pdf_pages))


def match_counts(pdf_fetches: DataFrame, facts: DataFrame) -> DataFrame:
    """fetch_id, n_emails for every PDF response; 0 when it has no pages or no matches.

    Counted per page before any explode (size of the match array), then summed per document, so
    documents without a match keep their zero.
    """
    stats = document_stats(facts).select("fetch_id", "n_emails")
    return pdf_fetches.select("fetch_id").join(stats, "fetch_id", "left").select(
        "fetch_id", F.coalesce(F.col("n_emails"), F.lit(0)).cast("long").alias("n_emails")
    )


def page_length_quantiles(pdf_pages: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """q, length: approximate quantiles of page length in code points (null text = 0).

    The length is taken on the map side and copies are removed on (fetch_id, page_no, length),
    exact since copies are identical rows, so no text is shuffled. percentile_approx keeps a
    mergeable summary per partition; rank error is at most 1/accuracy.
    """
    lengths = (
        pdf_pages.select("fetch_id", "page_no", F.length(F.coalesce(F.col("text"), F.lit(""))).alias("n"))
        .distinct()
        .select("n")
    )
    est = lengths.agg(F.percentile_approx("n", list(qs), accuracy).alias("v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return est.select(F.posexplode(F.arrays_zip(qarr.alias("q"), F.col("v").alias("length"))).alias("_i", "_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.length").cast("long").alias("length")
    )
