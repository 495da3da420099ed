"""The key sheet: normalised keys, ordinals, caps, seeded order, validation, lookup URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.operators.joins import left_join_spread
from mailtrail.functions.keys import hex_md5_order, looks_like_doi, normalize_key
from mailtrail.operators.ranking import global_rank

# The lookup service's base URL and the query parameter that carries the registered contact.
DEFAULT_LOOKUP_BASE = "https://api.unpaywall.org/v2/"
CONTACT_PARAMETER = "?email="


def sheet_keys(doi_list: DataFrame) -> DataFrame:
    """entry_id, key: the normalised key of every sheet line (null when blank)."""
    return doi_list.select("entry_id", normalize_key(F.col("doi")).alias("key"))


def ordinal_keys(doi_list: DataFrame) -> DataFrame:
    """entry_id, ordinal, key: lines numbered 1, 2, 3 ... in sheet order over the whole table."""
    return global_rank(sheet_keys(doi_list), ["entry_id"], "ordinal").select("entry_id", "ordinal", "key")


def ordinal_label(ordinal) -> F.Column:
    """The older runs' item label, e.g. '7° doi'."""
    return F.concat(F.col(ordinal).cast("string") if isinstance(ordinal, str) else ordinal.cast("string"), F.lit("° doi"))


def ordinal_labels(doi_list: DataFrame) -> DataFrame:
    """entry_id, ordinal, label."""
    return ordinal_keys(doi_list).select("entry_id", "ordinal", ordinal_label("ordinal").alias("label"))


def first_n_keys(doi_list: DataFrame, n: int = 20) -> DataFrame:
    """The n lines with the smallest ordinal, before any lookup; misses and bad keys use up the cap.

    The cap is the feature: a top-n by entry_id (per-partition top-n, then a merge of n rows per
    partition), numbered inside those n rows.
    """
    top = sheet_keys(doi_list).orderBy("entry_id").limit(n)
    return top.select("entry_id", F.row_number().over(Window.orderBy("entry_id")).cast("long").alias("ordinal"), "key")


def seeded_shuffle(doi_list: DataFrame, seed: int = 42) -> DataFrame:
    """entry_id, key, position: a fixed pseudo-random order by md5(seed|key), then entry_id.

    The order depends only on the values, never on partitioning, so reruns agree.
    """
    keyed = sheet_keys(doi_list).withColumn("_h", hex_md5_order(seed, F.coalesce(F.col("key"), F.lit(""))))
    return global_rank(keyed, ["_h", "entry_id"], "position").select("entry_id", "key", "position")


def first_n_shuffled(doi_list: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """The n lines with the smallest seeded positions (the cap is the feature)."""
    keyed = sheet_keys(doi_list).withColumn("_h", hex_md5_order(seed, F.coalesce(F.col("key"), F.lit(""))))
    top = keyed.orderBy("_h", "entry_id").limit(n)
    return top.select(
        "entry_id", "key", F.row_number().over(Window.orderBy("_h", "entry_id")).cast("long").alias("position")
    )


def key_sheet_validation(doi_list: DataFrame) -> DataFrame:
    """entry_id, key, check in ('null_key', 'not_doi', 'repeated', 'ok'), first rule that holds.

    'repeated' means an earlier line has the same key; the earliest line of each key comes from a
    partial/final aggregate, so a key repeated on many lines never lands in one task.
    """
    keys = sheet_keys(doi_list)
    first_line = keys.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("entry_id").alias("_first"))
    joined = left_join_spread(keys, first_line.withColumnRenamed("key", "_seen"), "key", "_seen", "entry_id")
    check = (
        F.when(F.col("key").isNull(), "null_key")
        .when(~looks_like_doi(F.col("key")), "not_doi")
        .when(F.col("entry_id") > F.col("_first"), "repeated")
        .otherwise("ok")
    )
    return joined.select("entry_id", "key", check.alias("check"))


def lookup_urls(
    doi_list: DataFrame,
    base: str = DEFAULT_LOOKUP_BASE,
    contact: str = "contact@example.org",
    escape: bool = False,
) -> DataFrame:
    """entry_id, url = base + key + '?email=' + contact, for every line with a key.

    With escape, every UTF-8 byte of the key other than letters, digits and '-._~' becomes %XX
    (upper-case hex). Spark's url_encode is form encoding, so three of its choices are undone:
    space as '+', '*' left as is, '~' encoded.
    """
    keys = sheet_keys(doi_list).where(F.col("key").isNotNull())
    k = F.col("key")
    if escape:
        k = F.url_encode(k)
        k = F.replace(F.replace(F.replace(k, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))
    return keys.select("entry_id", F.concat(F.lit(base), k, F.lit(CONTACT_PARAMETER), F.lit(contact)).alias("url"))
