"""Captured publisher landing pages: addresses in raw markup, contact panels, the page branch."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailtrail.functions.emails import find_emails
from mailtrail.functions.html import read_panels, select_texts
from mailtrail.operators.metadata import DEFAULT_NEEDLE, line_metadata, route
from mailtrail.session import ship_package_to_workers

ship_package_to_workers()

# Origin labels of the page branch, by network environment.
PAGE_ORIGINS = {"institutional": "elsevier institucional", "residential": "elsevier residencial"}

# Classes of the icon that a landing page shows beside each author with an address, by network environment.
PAGE_ICONS = {
    "institutional": frozenset({"icon-envelope"}),
    "residential": frozenset({"icon", "icon-envelope", "react-xocs-author-icon", "u-fill-grey8"}),
}

SELECTOR_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("contact_no", T.IntegerType()),
        T.StructField("contact", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def html_emails(landing_pages: DataFrame) -> DataFrame:
    """capture_id, match_no, email: pattern matches in the raw markup (tags and attributes included)."""
    # Outer form plus a position filter: same rows, and no inferred size filter that would run
    # the pattern a second time before the explode.
    found = landing_pages.select("capture_id", F.posexplode_outer(find_emails(F.col("html"))).alias("_pos", "email"))
    return found.where(F.col("_pos").isNotNull()).select(
        "capture_id", (F.col("_pos") + 1).cast("int").alias("match_no"), "email"
    )


def _selector_rows(container: str, target: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ids, nos, texts, errors = [], [], [], []
            for cid, html in zip(pdf["capture_id"], pdf["html"]):
                try:
                    found = select_texts(html, container, target)
                    rows = [(i, t, None) for i, t in enumerate(found, start=1)]
                except Exception as e:
                    # One malformed page must not stop the partition; it gives one row with its error.
                    rows = [(0, None, f"{type(e).__name__}: {e}")]
                for i, t, error in rows:
                    ids.append(cid)
                    nos.append(i)
                    texts.append(t)
                    errors.append(error)
            # Explicit dtypes: an empty batch would otherwise give a float column for the texts.
            yield pd.DataFrame(
                {
                    "capture_id": pd.Series(ids, dtype="int64"),
                    "contact_no": pd.Series(nos, dtype="int32"),
                    "contact": pd.Series(texts, dtype="object"),
                    "error": pd.Series(errors, dtype="object"),
                }
            )

    return run


def _parsed_panels(landing_pages: DataFrame, container: str = "e-address", target: str = "anchor-text") -> DataFrame:
    """capture_id, contact_no, contact, error: each contact panel, or the error of a page that fails.

    Pages reach Python in Arrow batches; on large markup, cap their size with
    ``spark.sql.execution.arrow.maxBytesPerBatch`` (the result does not depend on it).
    """
    html = F.col("html")
    # Only pages that can hold a panel go to Python. Class values reach the parser as written
    # unless a class attribute holds a character reference (which it decodes), so a page without
    # such an attribute needs both class names literally in its markup.
    # The three value forms the parser reads: double-quoted, single-quoted, unquoted.
    encoded_class = html.rlike(r"""(?i)class\s*=\s*(?:"[^"]*&|'[^']*&|[^\s>]*&)""")
    may_hold = (F.contains(html, F.lit(container)) & F.contains(html, F.lit(target))) | encoded_class
    pages = landing_pages.select("capture_id", "html").where(html.isNotNull() & may_hold)
    return pages.mapInPandas(_selector_rows(container, target), SELECTOR_SCHEMA)


def selector_text(landing_pages: DataFrame, container: str = "e-address", target: str = "anchor-text") -> DataFrame:
    """capture_id, contact_no, contact: the text of each contact panel, as is (no e-mail pattern)."""
    return _parsed_panels(landing_pages, container, target).where("error is null").drop("error")


def failed_landing_pages(landing_pages: DataFrame, container: str = "e-address", target: str = "anchor-text") -> DataFrame:
    """capture_id, error: captures whose markup could not be parsed."""
    return _parsed_panels(landing_pages, container, target).where("error is not null").select("capture_id", "error")


def latest_captures(landing_pages: DataFrame, environment: str) -> DataFrame:
    """doi, capture_id of the latest capture per key in one environment (ties by larger capture_id)."""
    g = landing_pages.where(F.col("environment") == environment).groupBy("doi").agg(
        F.max(F.struct("captured_at", "capture_id")).alias("_c")
    )
    return g.select("doi", F.col("_c.capture_id").alias("capture_id"))


def chosen_captures(
    doi_list: DataFrame, oa_metadata: DataFrame, landing_pages: DataFrame, environment: str, needle: str = DEFAULT_NEEDLE
) -> DataFrame:
    """entry_id, key, capture_id for every line routed to the page branch; capture_id is null without a capture."""
    lines = line_metadata(doi_list, oa_metadata).where(F.col("resolved"))
    routed = lines.where(route(needle, environment) == "page_" + environment).select("entry_id", "key")
    captures = latest_captures(landing_pages, environment).withColumnRenamed("doi", "key")
    return routed.join(captures, "key", "left").select("entry_id", "key", "capture_id")


def _page_counts(icon: frozenset[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for cid, html in zip(pdf["capture_id"], pdf["html"]):
                try:
                    texts, icons = read_panels(html, icon=icon)
                    rows.append((cid, icons, len(texts), None))
                except Exception as e:
                    # One malformed page must not stop the partition; its outcome records the error.
                    rows.append((cid, 0, 0, f"{type(e).__name__}: {e}"))
            out = pd.DataFrame(rows, columns=["capture_id", "icons", "n_contacts", "error"])
            yield out.astype({"capture_id": "int64", "icons": "int64", "n_contacts": "int64", "error": "object"})

    return run


def landing_page_outcomes(
    doi_list: DataFrame,
    oa_metadata: DataFrame,
    landing_pages: DataFrame,
    environment: str = "residential",
    needle: str = DEFAULT_NEEDLE,
) -> DataFrame:
    """entry_id, key, capture_id, icons, n_contacts, status, error: how every line of the page branch ended.

    status: 'no_capture', 'no_html', 'failed' (the markup could not be read, or fewer contacts than envelope
    icons, of which the page shows one per author with an address), 'no_contacts' or 'ok'. The markup
    of each chosen capture is read once, whatever number of lines shares it.
    """
    chosen = chosen_captures(doi_list, oa_metadata, landing_pages, environment, needle)
    markup = landing_pages.where(F.col("environment") == environment).select("capture_id", "html")
    wanted = markup.join(chosen.select("capture_id").distinct(), "capture_id", "left_semi")
    counts = wanted.where("html is not null").mapInPandas(
        _page_counts(PAGE_ICONS[environment]), "capture_id long, icons long, n_contacts long, error string"
    )
    j = chosen.join(counts, "capture_id", "left")
    status = (
        F.when(F.col("capture_id").isNull(), "no_capture")
        .when(F.col("icons").isNull(), "no_html")
        .when(F.col("error").isNotNull() | (F.col("n_contacts") < F.col("icons")), "failed")
        .when(F.col("n_contacts") == 0, "no_contacts")
        .otherwise("ok")
    )
    zero = F.lit(0).cast("long")
    return j.select(
        "entry_id", "key", "capture_id", F.coalesce("icons", zero).alias("icons"), F.coalesce("n_contacts", zero).alias("n_contacts"),
        status.alias("status"), "error",
    )


def landing_page_contacts(
    doi_list: DataFrame,
    oa_metadata: DataFrame,
    landing_pages: DataFrame,
    environment: str = "residential",
    needle: str = DEFAULT_NEEDLE,
) -> DataFrame:
    """entry_id, key, capture_id, contact_no, email, origin for lines routed to the page branch.

    The capture is chosen on narrow columns first; only the chosen captures' markup is parsed,
    once per capture even when its key is on several lines.
    """
    chosen = chosen_captures(doi_list, oa_metadata, landing_pages, environment, needle).where("capture_id is not null")
    # Markup is the wide column: only the environment's captures, two columns, enter the semi-join.
    markup = landing_pages.where(F.col("environment") == environment).select("capture_id", "html")
    wanted = markup.join(chosen.select("capture_id").distinct(), "capture_id", "left_semi")
    contacts = selector_text(wanted)
    return chosen.join(contacts, "capture_id", "inner").select(
        "entry_id",
        "key",
        "capture_id",
        "contact_no",
        F.col("contact").alias("email"),
        F.lit(PAGE_ORIGINS[environment]).alias("origin"),
    )
