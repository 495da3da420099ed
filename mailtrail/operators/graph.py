"""Connected groups: components of any link table, and research teams of addresses.

``connected_components`` alternates two grouped steps over the link table. In the first, every
node tells its larger neighbours about the smallest node it knows; in the second, every node's
smaller neighbours are linked to the smallest of them. Links turn into stars around the smallest
node of each component in a number of rounds that grows with the logarithm of the component's
size, so long chains settle too. There is no cap on rounds.

A hub that holds a large share of all links is met in two ways: smallest neighbours are grouped
minima (one row per node and task in the shuffle), and the join that brings a minimum back to the
links is salted by neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.session import checkpoint_root

#: Pieces that the links of one node are dealt into when its minimum is joined back.
SALTS = 16


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links (u, v) with ``m``, the smallest v of their u."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    dealt = smallest.withColumn("s", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return links.withColumn("s", F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int")).join(dealt, ["u", "s"]).drop("s")


def _links(df: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """A link (u, v) per row of ``df`` and pair of columns in ``ends``."""
    pairs = F.array(*[F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in ends])
    return df.select(F.inline(pairs))


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """node, component (its smallest node) for every node that has a link to another node.

    ``links`` may hold repeated links, either direction, self-links and nulls (both ignored).
    An empty table gives an empty result.
    """
    checkpoint_root(links.sparkSession)
    a, b = F.col(left), F.col(right)
    stars = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = _links(stars, ("u", "v"), ("v", "u"))
        down = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        stars = _links(_with_smallest(down), ("u", "m"), ("v", "m")).where("u <> v").distinct().checkpoint()
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def coauthor_components(contacts: DataFrame) -> DataFrame:
    """address, group_id (smallest address of its component, by code points), group_size.

    Two addresses are linked when some key has rows of both. Each address is linked to the
    smallest address of each of its keys, never to all others.
    """
    member = contacts.select("key", F.lower(F.col("email")).alias("address")).where(F.col("key").isNotNull()).distinct()
    member = member.where(F.col("address").isNotNull())
    first = member.groupBy("key").agg(F.min("address").alias("first"))
    found = connected_components(member.join(first, "key"), "address", "first")
    labels = (
        member.select("address")
        .distinct()
        .join(found, F.col("address") == F.col("node"), "left")
        .select("address", F.coalesce("component", "address").alias("group_id"))
    )
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("address", "group_id", "group_size")
