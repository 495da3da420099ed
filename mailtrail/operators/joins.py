"""Left joins whose key is null on many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_spread(left: DataFrame, right: DataFrame, left_key: str, right_key: str, by: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on one key each, with rows of a null key dealt over all tasks.

    A null key matches nothing, but a shuffle by the key alone sends all such rows to one task. A
    second pair of columns spreads them by the column ``by``; it is 0 on both sides for all other rows.
    The right side's 0 is computed from its key, since a plain constant would be optimized away.
    """
    spread = F.when(F.col(left_key).isNull(), F.xxhash64(by)).otherwise(F.lit(0))
    zero = F.pmod(F.xxhash64(right_key), F.lit(1))
    a, b = left.withColumn("_spread_l", spread), right.withColumn("_spread_r", zero)
    return a.join(b, (a[left_key] == b[right_key]) & (a["_spread_l"] == b["_spread_r"]), "left").drop("_spread_l", "_spread_r")
