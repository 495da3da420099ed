"""Intermediate tables that are computed once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailtrail.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Unlike a checkpoint this computes the rows once, and later steps read only the columns they need.
    The table stays until the checkpoint folder is cleared, since results may still be read from it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
