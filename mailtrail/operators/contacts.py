"""Contact rows with provenance, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.functions.emails import address_checks, email_domain, email_hash
from mailtrail.functions.keys import hex_md5_order
from mailtrail.operators.outcomes import ORIGIN_FIRST, ORIGIN_RETRY, PDF_STATUSES
from mailtrail.operators.pages import matches
from mailtrail.operators.ranking import global_rank

CONTACTS = "entry_id bigint, key string, email string, origin string, fetch_id bigint, page_no int, match_no int"
CONTACT_COLUMNS = ["entry_id", "key", "email", "origin", "fetch_id", "page_no", "match_no"]


def origin_label():
    return F.when(F.col("used_retry"), F.lit(ORIGIN_RETRY)).otherwise(F.lit(ORIGIN_FIRST))


def document_contacts(items: DataFrame, facts: DataFrame, keep_pages_before_failure: bool = False) -> DataFrame:
    """One row per match on the pages of each pdf line's deciding fetch.

    By default a document with a failed page gives no rows (its status is processing_failed).
    With keep_pages_before_failure, such documents keep the pages before the first failed one, as
    the sequential runs did.

    The match rows are the large, possibly skewed side (the hot volume); the items side has one
    row per line. AQE turns this into a broadcast join when the items side is small at run time,
    and splits skewed partitions of the match side otherwise.
    """
    chosen = F.col("status").isin(*PDF_STATUSES)
    if keep_pages_before_failure:
        chosen = chosen | F.col("pdf_with_failed_page")
    it = items.where(chosen).select(
        "entry_id",
        "key",
        F.col("deciding_fetch_id").alias("fetch_id"),
        origin_label().alias("origin"),
        F.col("first_failed_page").alias("_bad"),
    )
    m = matches(facts)
    j = m.join(it, "fetch_id", "inner")
    if keep_pages_before_failure:
        j = j.where(F.col("_bad").isNull() | (F.col("page_no") < F.col("_bad")))
    return j.select(*CONTACT_COLUMNS)


def union_origins(document_rows: DataFrame, page_rows: DataFrame) -> DataFrame:
    """email, origin, entry_id, key of both branches as a bag (UNION ALL, nothing de-duplicated)."""
    cols = ["email", "origin", "entry_id", "key"]
    return document_rows.select(*cols).unionByName(page_rows.select(*cols))


def distinct_contacts(contacts: DataFrame) -> DataFrame:
    """address (lower-cased), n_keys, n_rows, first_entry_id."""
    return contacts.groupBy(F.lower(F.col("email")).alias("address")).agg(
        F.count_distinct("key").alias("n_keys"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("entry_id").alias("first_entry_id"),
    )


def suspicious_addresses(contacts: DataFrame) -> DataFrame:
    """address (lower-cased), checks, n_rows, n_keys for addresses that fail a plausibility check.

    Rows are grouped per address first (partial aggregation), so each distinct address is checked
    once; see ``address_checks`` for the checks.
    """
    per = contacts.groupBy(F.lower(F.col("email")).alias("address")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("key").alias("n_keys")
    )
    flagged = per.select("address", address_checks(F.col("address")).alias("checks"), "n_rows", "n_keys")
    return flagged.where(F.size("checks") > 0)


def masked_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts with the address replaced by its SHA-256 (of the lower-cased text) and its domain."""
    return contacts.select(
        "entry_id",
        "page_no",
        "match_no",
        email_hash(F.col("email")).alias("email_hash"),
        email_domain(F.col("email")).alias("domain"),
        "origin",
    )


def contacts_by_domain(contacts: DataFrame) -> DataFrame:
    """domain, n_rows, n_addresses, n_keys."""
    return contacts.groupBy(email_domain(F.col("email")).alias("domain")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.lower(F.col("email"))).alias("n_addresses"),
        F.count_distinct("key").alias("n_keys"),
    )


def top_email_domains(contacts: DataFrame, k: int = 20) -> DataFrame:
    """rank, domain, n_addresses of the k domains with most distinct addresses (ties by domain)."""
    per = contacts_by_domain(contacts)
    top = per.orderBy(F.desc("n_addresses"), "domain").limit(k)
    w = Window.orderBy(F.desc("n_addresses"), "domain")
    return top.select(F.row_number().over(w).alias("rank"), "domain", "n_addresses")


def output_order(contacts: DataFrame) -> DataFrame:
    """row_no, entry_id, page_no, match_no, email: global gapless numbering in (entry_id, page_no, match_no) order."""
    narrow = contacts.select("entry_id", "page_no", "match_no", "email")
    return global_rank(narrow, ["entry_id", "page_no", "match_no"], "row_no").select(
        "row_no", "entry_id", "page_no", "match_no", "email"
    )


def review_sample(contacts_with_publisher: DataFrame, per: int = 5, seed: int = 42) -> DataFrame:
    """publisher, entry_id, page_no, match_no, email: per publisher the `per` rows with the smallest hash.

    The hash is md5(seed|entry_id|page_no|match_no). Each task keeps at most `per` rows of a
    publisher before the shuffle, so a publisher with a third of all rows is no burden.
    """
    h = hex_md5_order(
        seed, F.col("entry_id").cast("string"), F.col("page_no").cast("string"), F.col("match_no").cast("string")
    )
    rows = contacts_with_publisher.select("publisher", "entry_id", "page_no", "match_no", "email", h.alias("_h"))
    first = Window.partitionBy("publisher").orderBy("_h", "entry_id", "page_no", "match_no")
    ranked = rows.withColumn("_rank", F.row_number().over(first))
    return ranked.where(F.col("_rank") <= per).select("publisher", "entry_id", "page_no", "match_no", "email")


def approx_distinct_addresses(contacts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """domain, estimate: HyperLogLog++ estimate of distinct lower-cased addresses per domain and overall (domain null)."""
    a = contacts.select(email_domain(F.col("email")).alias("domain"), F.lower(F.col("email")).alias("address"))
    g = a.rollup("domain").agg(F.grouping_id().alias("_gid"), F.approx_count_distinct("address", rsd).alias("n"))
    return g.select(F.when(F.col("_gid") == 0, F.col("domain")).alias("domain"), F.col("n").cast("double").alias("estimate"))


def domain_heavy_hitters(contacts: DataFrame, share: float = 0.01) -> DataFrame:
    """domain, rows_estimate for domains holding at least `share` of all contact rows.

    Per-domain counts are a partial/final hash aggregate (one small map per task, no row sampled or
    dropped); the threshold is a scalar subquery over the total, so the counts are exact.
    """
    d = contacts.select(email_domain(F.col("email")).alias("domain"))
    total = d.agg(F.count(F.lit(1)))
    counts = d.groupBy("domain").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") >= F.lit(share) * total.scalar())
