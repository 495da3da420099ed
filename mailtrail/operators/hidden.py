"""Addresses that the plain pattern misses, all places where an address stands, and texts without addresses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.emails import SAFE_EMAIL_PATTERN, email_hash, find_emails
from mailtrail.functions.hidden_emails import BROKEN_FORM, WRITTEN_FORM, hidden_emails


def missed_addresses(pdf_pages: DataFrame) -> DataFrame:
    """fetch_id, page_no, form ('written' or 'broken'), match_no, email: addresses that the plain pattern misses.

    The texts are searched on the map side; only what was found is compared, so that a page that was
    delivered twice counts once.
    """
    # The outer form leaves the optimizer no size filter that would search every text a second time.
    found = pdf_pages.select("fetch_id", "page_no", F.inline_outer(hidden_emails(F.col("text"))))
    return found.where(F.col("email").isNotNull()).distinct().select("fetch_id", "page_no", "form", "match_no", "email")


def address_locations(texts: dict[str, tuple[DataFrame, str, str]], wanted: list[str] | DataFrame | None = None) -> DataFrame:
    """address, source, row_id, page_no, n_matches: every text in which an address stands.

    ``texts`` maps a table's name to the table, its id column and its text column; page_no is taken where the
    table has it. All three forms of an address count. ``wanted`` limits the result to some addresses, as
    a list or a table with a column address; case does not matter.
    """

    def found(source: str) -> DataFrame:
        table, row_id, text = texts[source]
        page = F.col("page_no") if "page_no" in table.columns else F.lit(None).cast("int")
        every = F.concat(find_emails(F.col(text)), F.transform(hidden_emails(F.col(text)), lambda m: m["email"]))
        rows = table.select(F.col(row_id).cast("long").alias("row_id"), page.alias("page_no"), F.transform(every, F.lower).alias("all"))
        return rows.where(F.size("all") > 0).distinct().select(F.lit(source).alias("source"), "row_id", "page_no", F.explode("all").alias("address"))

    rows = reduce(DataFrame.unionByName, map(found, texts))
    if isinstance(wanted, DataFrame):
        rows = rows.join(wanted.select(F.lower("address").alias("address")).distinct(), "address", "left_semi")
    elif wanted is not None:
        rows = rows.where(F.col("address").isin([a.lower() for a in wanted]))
    return rows.groupBy("address", "source", "row_id", "page_no").agg(F.count(F.lit(1)).alias("n_matches"))


def _redacted(rows: DataFrame, pattern: str, find, email) -> DataFrame:
    """Replace every match in text by '<hash>' and add their number to n_redacted.

    The pieces that a split by the pattern leaves stand between the matches.
    """

    def piece(between: Column, match: Column) -> Column:
        return F.concat(between, F.coalesce(F.concat(F.lit("<"), email_hash(email(match)), F.lit(">")), F.lit("")))

    joined = F.array_join(F.zip_with(F.split("text", pattern, -1), "_found", piece), "")
    n = F.coalesce(F.size("_found"), F.lit(0))
    return (
        rows.withColumn("_found", F.when(F.col("text").isNotNull(), find(F.col("text"))))
        .withColumn("text", F.when(n > 0, joined).otherwise(F.col("text")))
        .withColumn("n_redacted", F.col("n_redacted") + F.greatest(n, F.lit(0)))
        .drop("_found")
    )


def redacted_pages(pdf_pages: DataFrame) -> DataFrame:
    """fetch_id, page_no, text, n_redacted: the page texts with each address replaced by its hash.

    Written addresses go first, then broken ones, then plain ones, each in the result of the step before.
    The hash is that of ``masked_contacts``, so the same person can still be followed through all
    texts. Everything else stays as it is; a null text stays null.
    """
    pages = pdf_pages.select("fetch_id", "page_no", "text").repartition("fetch_id", "page_no").dropDuplicates(["fetch_id", "page_no"])
    rows = pages.withColumn("n_redacted", F.lit(0).cast("long"))
    for pattern, find, email in (WRITTEN_FORM, BROKEN_FORM, (SAFE_EMAIL_PATTERN, find_emails, lambda m: m)):
        rows = _redacted(rows, pattern, find, email)
    return rows
