"""Joins whose keys may be held by a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces that the rows of one key are dealt into.
SALTS = 16


def join_spread(rows: DataFrame, summary: DataFrame, keys: list[str], by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``summary``, which has one row per key.

    The rows of a key are dealt by the column ``by`` over SALTS tasks, and each gets the summary's row.
    """
    dealt = summary.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(SALTS)).cast("int"))
    return salted.join(dealt, [*keys, "_salt"], how).drop("_salt")
