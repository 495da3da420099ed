"""Input tables with declared schemas.

Nothing is inferred: every reader passes its schema, so a file with other column types
fails on read instead of silently changing the plan. Parquet readers prune columns and take
pushed-down filters, so only the columns a step uses are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The key sheet: one row per sheet line; entry_id ascending is sheet order.
DOI_LIST = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("doi", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# Metadata lookups, one row per lookup; body is the JSON text as received.
OA_METADATA = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("doi", T.StringType()),
        T.StructField("looked_up_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Captured fetches of chosen document URLs, one row per attempt.
FETCH_LOG = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("doi", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("final_url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("downloaded_at", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("body_bytes", T.LongType()),
    ]
)

# Page texts extracted from fetched PDF bodies, one row per page.
PDF_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

# Captured HTML of publisher landing pages.
LANDING_PAGES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("doi", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

# Author lists, one row per author of an article. Not every run needs them, so they are read on their own.
ARTICLE_AUTHORS = T.StructType(
    [
        T.StructField("author_id", T.LongType()),
        T.StructField("doi", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("given", T.StringType()),
        T.StructField("family", T.StringType()),
    ]
)

SCHEMAS = {
    "doi_list": DOI_LIST,
    "oa_metadata": OA_METADATA,
    "fetch_log": FETCH_LOG,
    "pdf_pages": PDF_PAGES,
    "landing_pages": LANDING_PAGES,
}


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared schema (parquet, orc, json or csv with header)."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


@dataclass(frozen=True)
class Tables:
    """The five inputs of one run."""

    doi_list: DataFrame
    oa_metadata: DataFrame
    fetch_log: DataFrame
    pdf_pages: DataFrame
    landing_pages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "Tables":
        """Read ``<folder>/<table>.parquet`` for each input table."""
        base = folder.rstrip("/")
        return cls(**{name: read_table(spark, f"{base}/{name}.{fmt}", schema, fmt) for name, schema in SCHEMAS.items()})

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> "Tables":
        """Read each input table from its own location."""
        return cls(**{name: read_table(spark, paths[name], schema, fmt) for name, schema in SCHEMAS.items()})
