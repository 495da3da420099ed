"""Plan properties that the design relies on at scale, read from the physical plans.

The wide columns (page text, landing-page markup, metadata body) must never enter a shuffle in
reports whose results do not carry them: the pattern and the JSON parsing run on the map side,
and only narrow columns are exchanged.
"""

from __future__ import annotations

import pytest

from mailtrail.plans import jobs as J
from mailtrail.plans import reports as R
from mailtrail.sources import Tables
from tests.conftest import scale_dir

WIDE = {"text", "html", "body"}

NARROW_REPORTS = [
    "item_outcomes",
    "match_counts",
    "extract_emails",
    "page_error_drop",
    "page_error_partial",
    "approx_page_length_quantiles",
    "html_emails",
    "metadata_fields",
    "exclude_publisher",
    "usable_items",
    "route_items",
    "classify_response",
    "host_fetch_quality",
    "outcome_rollup",
    "daily_outcome_counts",
    "contacts_per_publisher",
    "documents_without_contacts",
    "first_contact_page",
    "distinct_contacts",
    "contacts_by_domain",
    "masked_contacts",
    "suspicious_addresses",
    "approx_distinct_addresses",
    "error_isolation",
    "metadata_changes",
    "missed_keys",
    "publisher_exclusion_report",
    "first_success",
    "attach_response",
    "host_redirects",
    "stage_elapsed",
    "retry_effectiveness",
    "slowest_items",
    "top_email_domains",
    "fetch_success_model",
    "refetch_candidates",
    "yield_by_year",
]


def _nodes(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _nodes(plan.executedPlan())
        return
    yield plan
    for seq in (plan.children(), plan.subqueries()):
        for i in range(seq.size()):
            yield from _nodes(seq.apply(i))


def _names(seq) -> set[str]:
    return {seq.apply(i).name() for i in range(seq.size())}


def _references(node) -> set[str]:
    exprs = node.expressions()
    names: set[str] = set()
    for i in range(exprs.size()):
        names |= _names(exprs.apply(i).references().toSeq())
    return names


def shuffled_wide_columns(df) -> list[tuple[str, set[str]]]:
    """(exchange kind, wide columns) for every exchange that carries a wide column.

    An exchange carries one when its output has it, or when it sits on a partial aggregate whose
    expressions read it (the buffer columns then have the aggregate's names, e.g. ``first``).
    """
    found = []
    for node in _nodes(df._jdf.queryExecution().executedPlan()):
        if "Exchange" not in node.nodeName():
            continue
        wide = _names(node.output()) & WIDE
        child = node.children().apply(0)
        if "Aggregate" in child.nodeName():
            wide |= _references(child) & WIDE
        if wide:
            found.append((node.nodeName(), wide))
    return found


@pytest.mark.parametrize("name", NARROW_REPORTS)
def test_wide_columns_stay_out_of_shuffles(spark, name):
    df = getattr(R, name)(spark, scale_dir("sf0.01"))
    assert shuffled_wide_columns(df) == []


@pytest.mark.parametrize("name", ["document_pages", "latest_metadata", "resolve_keys"])
def test_the_check_sees_wide_columns_where_results_carry_them(spark, name):
    """The plan walk does find the wide column in reports whose results hold it."""
    df = getattr(R, name)(spark, scale_dir("sf0.01"))
    assert shuffled_wide_columns(df) != []


JOINING_REPORTS = [
    "item_outcomes",
    "union_origins",
    "landing_page_contacts",
    "host_fetch_sessions",
    "host_interleave",
    "shuffle_host_spread",
    "review_sample",
    "attempted_count",
    "first_contact_page",
    "fetch_model_evaluation",
    "approx_domain_heavy_hitters",
]


@pytest.mark.parametrize("name", JOINING_REPORTS)
def test_no_join_lists_all_pairs(spark, name):
    """Every join is an equi-join: no cartesian product or nested-loop join, subqueries included."""
    df = getattr(R, name)(spark, scale_dir("sf0.01"))
    kinds = {n.nodeName() for n in _nodes(df._jdf.queryExecution().executedPlan())}
    assert not kinds & {"CartesianProduct", "BroadcastNestedLoopJoin"}, kinds


@pytest.mark.parametrize("name", ["extract_emails", "match_counts", "item_outcomes", "distinct_contacts", "html_emails"])
def test_the_pattern_runs_once_per_text(spark, name):
    """One evaluation of the address pattern in the plan: no inferred filter repeats it."""
    plan = getattr(R, name)(spark, scale_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize("job", ["resolved_cap_run", "sequential_capped_run", "shuffled_capped_run"])
def test_capped_runs_filter_page_texts_where_they_are_scanned(spark, job):
    """Even when Spark expects no table to be small, page texts are cut to the run's documents without a shuffle."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = getattr(J, job)(Tables.read(spark, scale_dir("sf0.01")))
        found = [shuffled_wide_columns(df) for df in (result if isinstance(result, tuple) else [result])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not any("text" in wide for exchanges in found for _, wide in exchanges), found
