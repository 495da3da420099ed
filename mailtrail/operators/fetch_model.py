"""The chance that an item's first fetch yields a PDF, learned from past fetches.

A smoothed frequency model over the features of the requested URL, with back-off: the rate of a
(host, link kind) cell is shrunk towards its host's rate, and the host's rate towards the global
rate, each with a prior weight of ``prior`` fetches. Link kind tells a direct PDF link (the
metadata's url_for_pdf, or a path ending in .pdf) from a landing page link. Counting is a grouped
aggregate, so training is one pass over the log; scoring is a join on the cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.urls import url_host
from mailtrail.operators.fetches import response_word


def link_kind(url: F.Column, pdf_url: F.Column | None = None, landing_url: F.Column | None = None) -> F.Column:
    """'pdf_link' for the metadata's PDF link, 'landing_link' for its landing link; without
    metadata, 'pdf_link' when the path looks like a PDF file, else 'other_link'."""
    path = F.lower(F.regexp_extract(url, r"^[^?#]*", 0))
    by_path = F.when(path.endswith(".pdf") | path.contains("/pdf/"), F.lit("pdf_link")).otherwise(F.lit("other_link"))
    if pdf_url is None or landing_url is None:
        return by_path
    return F.when(url == pdf_url, F.lit("pdf_link")).when(url == landing_url, F.lit("landing_link")).otherwise(by_path)


def first_attempts(fetch_log: DataFrame, oa_metadata: DataFrame | None = None) -> DataFrame:
    """One row per (doi, url): the earliest attempt-1 fetch, its start, features and label (1 = PDF).

    With the metadata lookups, the link kind says whether the URL was the key's PDF link or its
    landing link (joined on doi, one parsed record per key).
    """
    first = fetch_log.where(F.col("attempt") == 1).groupBy("doi", "url").agg(
        F.min(F.struct("started_at", "fetch_id", "status", "content_type")).alias("f")
    )
    if oa_metadata is not None:
        from mailtrail.operators.metadata import metadata_fields

        links = metadata_fields(oa_metadata).select(F.col("doi").alias("_md"), "pdf_url", "landing_url")
        first = first.join(links, first["doi"] == links["_md"], "left")
        kind = link_kind(F.col("url"), F.col("pdf_url"), F.col("landing_url"))
    else:
        kind = link_kind(F.col("url"))
    return first.select(
        "doi",
        "url",
        F.col("f.started_at").alias("started_at"),
        url_host(F.col("url")).alias("host"),
        kind.alias("kind"),
        (response_word(F.col("f.status"), F.col("f.content_type")) == "pdf").cast("int").alias("label"),
    )


def train(examples: DataFrame, prior: float = 5.0) -> DataFrame:
    """host, kind, fetches, pdfs, p_pdf: smoothed rates per cell with back-off to host and global."""
    glob = examples.agg((F.sum("label") / F.count(F.lit(1))).alias("_g"))
    hosts = examples.groupBy("host").agg(F.count(F.lit(1)).alias("_hn"), F.sum("label").alias("_hp"))
    cells = examples.groupBy("host", "kind").agg(F.count(F.lit(1)).alias("fetches"), F.sum("label").alias("pdfs"))
    g = glob.scalar()
    host_rate = (F.col("_hp") + F.lit(prior) * g) / (F.col("_hn") + F.lit(prior))
    j = cells.join(hosts, cells["host"].eqNullSafe(hosts["host"]), "inner").drop(hosts["host"])
    p = (F.col("pdfs") + F.lit(prior) * host_rate) / (F.col("fetches") + F.lit(prior))
    return j.select("host", "kind", "fetches", F.col("pdfs").cast("long").alias("pdfs"), p.alias("p_pdf"))


def score(examples: DataFrame, model: DataFrame, default: float | F.Column) -> DataFrame:
    """Add p_pdf to each example from its cell; unseen cells get ``default``."""
    m = model.select(F.col("host").alias("_mh"), F.col("kind").alias("_mk"), "p_pdf")
    j = examples.join(m, examples["host"].eqNullSafe(m["_mh"]) & (examples["kind"] == m["_mk"]), "left")
    fallback = default if isinstance(default, F.Column) else F.lit(default)
    return j.withColumn("p_pdf", F.coalesce(F.col("p_pdf"), fallback)).drop("_mh", "_mk")


def fetch_success_model(fetch_log: DataFrame, oa_metadata: DataFrame | None = None, prior: float = 5.0) -> DataFrame:
    """The model trained on every first attempt in the log."""
    return train(first_attempts(fetch_log, oa_metadata), prior)


def evaluate(examples: DataFrame, train_share: float = 0.8, prior: float = 5.0) -> DataFrame:
    """Held-out check: train on the earlier fetches, score the later ones.

    The cut is the approximate ``train_share`` quantile of started_at, so later fetches are never
    seen in training. One row: cut, train_items, test_items, base_rate (the training PDF rate),
    model_brier and base_brier (mean squared error of the model and of the constant base rate on
    the held-out items; lower is better), model_log_loss.
    """
    micros = F.unix_micros(F.col("started_at"))
    # Scalar subqueries: one number each, computed by a partial/final aggregate.
    cut = examples.agg(F.percentile_approx(micros, train_share, 10000)).scalar()
    older = examples.where(micros < cut)
    newer = examples.where(micros >= cut)
    base = older.agg(F.avg("label")).scalar()
    scored = score(newer, train(older, prior), base)
    p = F.least(F.greatest(F.col("p_pdf"), F.lit(1e-6)), F.lit(1 - 1e-6))
    y = F.col("label")
    test = scored.agg(
        F.count(F.lit(1)).alias("test_items"),
        F.avg((F.col("p_pdf") - y) ** 2).alias("model_brier"),
        F.avg((base - y) ** 2).alias("base_brier"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("model_log_loss"),
    )
    return test.select(
        F.timestamp_micros(cut).alias("cut"),
        older.agg(F.count(F.lit(1))).scalar().alias("train_items"),
        "test_items",
        base.alias("base_rate"),
        "model_brier",
        "base_brier",
        "model_log_loss",
    )
