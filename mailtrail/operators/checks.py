"""Checks before and after a run: captured tables against each other, what an interrupted run still has to
do, and why two revisions of the rules count differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.operators.fetches import first_success, response_word
from mailtrail.operators.metadata import DEFAULT_NEEDLE, latest_found_fields, latest_lookups, publisher_text
from mailtrail.operators.outcomes import PDF_STATUSES, page_failures
from mailtrail.operators.sheet import sheet_keys

#: Problems of a fetch, in the order in which they are listed.
PROBLEMS = ("no_fetch", "no_pages", "page_gap", "unknown_key", "other_url", "no_first_try", "time_order")


def capture_audit(doi_list: DataFrame, oa_metadata: DataFrame, fetch_log: DataFrame, pdf_pages: DataFrame) -> DataFrame:
    """fetch_id, problem: every way in which a captured fetch does not fit the other tables.

    'no_fetch': pages whose fetch is not in the log; 'no_pages': a PDF response without pages; 'page_gap': page
    numbers that are not 1 to the number of pages; 'unknown_key': the key is not on the sheet;
    'other_url': not the URL that the key's metadata names; 'no_first_try': a second attempt without a
    first; 'time_order': times that run backwards. Rows that were shipped twice count once.

    Gaps show in three numbers of a document (pages, smallest, largest), so no page list is collected.
    What is known of a key, and its fetches, meet in one grouping each; one full join then sets the
    fetches beside the documents.
    """
    known = (
        sheet_keys(doi_list).where("key is not null").select(F.col("key").alias("doi"), F.lit(True).alias("on_sheet"), F.lit(None).cast("string").alias("chosen_url"))
        .unionByName(latest_found_fields(oa_metadata).select("doi", F.lit(False).alias("on_sheet"), "chosen_url"))
        .groupBy("doi").agg(F.bool_or("on_sheet").alias("on_sheet"), F.max("chosen_url").alias("chosen_url"))
    )
    fetches = fetch_log.select(
        "fetch_id", "doi", "url", "attempt", "started_at", "downloaded_at", "processed_at",
        (response_word(F.col("status"), F.col("content_type")) == "pdf").alias("is_pdf"),
    ).dropDuplicates(["fetch_id"])
    tried = fetch_log.where("attempt = 1").select("doi", "url").distinct().withColumn("tried", F.lit(True))
    seen = fetches.join(known, "doi", "left").join(tried, ["doi", "url"], "left")
    pages = pdf_pages.select("fetch_id", "page_no").distinct().groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("pages"), F.min("page_no").alias("first"), F.max("page_no").alias("last")
    )
    both = seen.withColumn("logged", F.lit(True)).join(pages, "fetch_id", "full")

    def before(later: str, earlier: str) -> Column:
        return F.coalesce(F.col(later) < F.col(earlier), F.lit(False))

    logged, has_pages = F.col("logged").isNotNull(), F.col("pages").isNotNull()
    holds = {
        "no_fetch": ~logged,
        "no_pages": logged & F.col("is_pdf") & ~has_pages,
        "page_gap": has_pages & ((F.col("first") != 1) | (F.col("last") != F.col("pages"))),
        "unknown_key": logged & ~F.coalesce("on_sheet", F.lit(False)),
        "other_url": logged & ~F.coalesce(F.col("url") == F.col("chosen_url"), F.lit(False)),
        "no_first_try": logged & (F.col("attempt") == 2) & F.col("tried").isNull(),
        "time_order": before("downloaded_at", "started_at") | before("processed_at", "downloaded_at") | before("processed_at", "started_at"),
    }
    found = F.array_compact(F.array(*[F.when(holds[p], F.lit(p)) for p in PROBLEMS]))
    return both.select("fetch_id", F.explode(found).alias("problem"))


def resume_worklist(
    doi_list: DataFrame, oa_metadata: DataFrame, fetch_log: DataFrame, pdf_pages: DataFrame, needle: str = DEFAULT_NEEDLE
) -> DataFrame:
    """key, step, url, first_entry_id: every key that still needs work after an interrupted run, and what comes next.

    'lookup': never looked up; 'fetch': its document was not tried; 'retry': it failed on a certificate and was
    not tried again; 'extract': the document is here but has no pages yet. Keys that are finished, or failed for
    good, have no row. Each key is decided once, however many lines it stands on.
    """
    keys = sheet_keys(doi_list).where("key is not null").groupBy("key").agg(F.min("entry_id").alias("first_entry_id"))
    looked_up = latest_lookups(oa_metadata).select(F.col("doi").alias("key"))
    never = keys.join(looked_up, "key", "left_anti").select("key", F.lit("lookup").alias("step"), F.lit(None).cast("string").alias("url"), "first_entry_id")

    found = latest_found_fields(oa_metadata).where("parsed and chosen_url is not null")
    usable = found.where(~F.contains(publisher_text(), F.lit(needle))).select(F.col("doi").alias("key"), F.col("chosen_url").alias("url"))
    tries = first_success(fetch_log).withColumnRenamed("doi", "key")
    state = keys.join(usable, "key").join(tries, ["key", "url"], "left")
    is_pdf = F.col("deciding_fetch_id").isNotNull() & (response_word(F.col("d_status"), F.col("d_content_type")) == "pdf")
    step = (
        F.when(F.col("first_fetch_id").isNull(), "fetch")
        .when(F.col("used_retry") & F.col("retry_fetch_id").isNull(), "retry")
        .when(is_pdf, "extract")
    )
    steps = state.select("key", step.alias("step"), "url", "first_entry_id", "deciding_fetch_id").where("step is not null")
    has_pages = pdf_pages.select(F.col("fetch_id").alias("deciding_fetch_id")).distinct()
    extracts = steps.where("step = 'extract'").join(has_pages, "deciding_fetch_id", "left_anti")
    others = steps.where("step != 'extract'")
    return never.unionByName(others.drop("deciding_fetch_id")).unionByName(extracts.drop("deciding_fetch_id"))


def revision_differences(items: DataFrame, facts: DataFrame, pdf_pages: DataFrame) -> DataFrame:
    """entry_id, key, first_emails, latest_emails, cause: lines where the first revision's rules count other addresses.

    That revision (1) gave up on a body without the field publisher, or whose best location lacks the field
    url_for_pdf, (2) took any second attempt with status 200 for a PDF, and (3) kept the pages before a failed
    one. ``cause`` is the first of 'missing_field', 'retry_type' and 'failed_page' that applies. Both counts come
    from one grouping of the page facts.
    """
    counts = (
        facts.join(page_failures(pdf_pages), "fetch_id", "left")
        .groupBy("fetch_id")
        .agg(
            F.sum(F.size("emails")).alias("all_emails"),
            F.sum(F.when(F.col("first_failed_page").isNull() | (F.col("page_no") < F.col("first_failed_page")), F.size("emails"))).alias("kept_emails"),
        )
        .withColumnRenamed("fetch_id", "deciding_fetch_id")
    )
    # Other lines have no document that either revision would read.
    reached = items.where("deciding_fetch_id is not null and publisher is not null and status != 'publisher_excluded'")
    lines = reached.join(counts, "deciding_fetch_id", "left")
    lacks = (F.col("publisher_state") == "missing") | F.coalesce(F.col("pdf_link_state") == "missing", F.lit(False))
    retry_type = F.col("used_retry") & (F.col("http_status") == 200) & (F.col("word") != "pdf")
    first = F.when(~lacks & ((F.col("word") == "pdf") | retry_type), F.col("kept_emails"))
    latest = F.when(F.col("status").isin(*PDF_STATUSES), F.col("all_emails"))
    cause = F.when(lacks, "missing_field").when(retry_type, "retry_type").otherwise("failed_page")
    return lines.select(
        "entry_id",
        "key",
        F.coalesce(first, F.lit(0)).cast("long").alias("first_emails"),
        F.coalesce(latest, F.lit(0)).cast("long").alias("latest_emails"),
        cause.alias("cause"),
    ).where("first_emails != latest_emails")
