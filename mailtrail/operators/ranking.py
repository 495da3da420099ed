"""Ranks in a total order, without funnelling rows into one task.

``row_number()`` over a window with no partition (or partitioned by a hot key) moves every row of
the window into a single task. Here the rows are range-partitioned on (group, order) instead, so
the sort is spread over all tasks and even a group holding a third of all rows is split across
many partitions:

1. ``repartitionByRange`` + ``sortWithinPartitions`` on the group and order columns;
2. in the same pass every row gets its partition number and its position inside the partition
   (``monotonically_increasing_id`` counts the rows of a partition in the order the sort produced
   them). The result is checkpointed to the reliable checkpoint folder, so the two following
   steps see one evaluation of the sampled range boundaries;
3. per (partition, group): the first position and the row count. A range partition holds a
   contiguous run of groups, so this table has at most groups + partitions - 1 rows. A window
   over it, partitioned by group and ordered by partition, gives each piece the number of rows
   of the same group in earlier partitions;
4. a join on (partition, group) turns each position into the rank.

Everything runs in the JVM under generated code; no row goes through Python. The order columns
must make the order total within a group (end with a unique id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.session import checkpoint_root

_PART = "_rk_part"
_POS = "_rk_pos"
# monotonically_increasing_id() puts the partition index in the bits above bit 33.
_PARTITION_SHIFT = 1 << 33


def _partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based gapless rank inside each group in a total order.

    Hot groups are split across tasks. Null group values form their own group. Pass narrow
    frames (keys and the columns needed afterwards) and join wide columns back by id.
    """
    checkpoint_root(df.sparkSession)
    group_cols = list(group_cols)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keys = [F.col(c) for c in group_cols] + order
    n = _partitions(df, num_partitions)
    seq = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.col(_PART).cast("long") * F.lit(_PARTITION_SHIFT))
        .checkpoint(eager=True)
    )
    pieces = seq.groupBy(_PART, *group_cols).agg(F.min(_POS).alias("_rk_first"), F.count(F.lit(1)).alias("_rk_n"))
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col(_PART).alias("_rk_opart"),
        *[F.col(c).alias(f"_rk_g{i}") for i, c in enumerate(group_cols)],
        (F.coalesce(F.sum("_rk_n").over(before), F.lit(0)) - F.col("_rk_first")).alias("_rk_shift"),
    )
    cond = [seq[_PART] == offsets["_rk_opart"]] + [
        seq[c].eqNullSafe(offsets[f"_rk_g{i}"]) for i, c in enumerate(group_cols)
    ]
    joined = seq.join(offsets, cond, "inner")
    ranked = joined.withColumn(out, (F.col(_POS) + F.col("_rk_shift") + F.lit(1)).cast("long"))
    return ranked.drop(_PART, _POS, "_rk_opart", "_rk_shift", *[f"_rk_g{i}" for i in range(len(group_cols))])


def global_rank(df: DataFrame, order_cols: Sequence[str | Column], out: str, num_partitions: int | None = None) -> DataFrame:
    """1-based gapless rank over the whole frame in a total order."""
    return rank_within(df, [], order_cols, out, num_partitions=num_partitions)
