"""The fetch log: URL parts, response words, the deciding attempt per item, retry and host reports.

fetch_log may hold rows shipped twice; they are equal in every column, so every step here either
de-duplicates on fetch_id or uses aggregates that a copy does not change (min, max, count distinct).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.functions.times import seconds_between
from mailtrail.functions.urls import effective_port, url_host, url_port, url_scheme
from mailtrail.operators.ranking import rank_within

CERTIFICATE_FAILURE = "certificate_verify_failed"


def distinct_fetches(fetch_log: DataFrame) -> DataFrame:
    """One row per fetch_id (copies are identical, so any row stands for all)."""
    return fetch_log.dropDuplicates(["fetch_id"])


def response_word(status: Column, content_type: Column) -> Column:
    """'no_response', 'pdf', 'not_found', 'not_pdf' or 'bad_status', first rule that holds.

    The type test is a case-sensitive substring test on the raw header, a missing header being ''.
    """
    return (
        F.when(status.isNull(), "no_response")
        .when((status == 200) & F.contains(F.coalesce(content_type, F.lit("")), F.lit("pdf")), "pdf")
        .when(status == 404, "not_found")
        .when(status == 200, "not_pdf")
        .otherwise("bad_status")
    )


def response_host(word: Column, final_url: Column) -> Column:
    """Host after redirects, null for 'not_found' and 'no_response'."""
    return F.when(word.isin("not_found", "no_response"), F.lit(None).cast("string")).otherwise(url_host(final_url))


def url_parts(fetch_log: DataFrame) -> DataFrame:
    """fetch_id, scheme, host, port, effective_port, final_host for every distinct fetch."""
    f = distinct_fetches(fetch_log.select("fetch_id", "url", "final_url"))
    u = F.col("url")
    return f.select(
        "fetch_id",
        url_scheme(u).alias("scheme"),
        url_host(u).alias("host"),
        url_port(u).alias("port"),
        effective_port(u).alias("effective_port"),
        url_host(F.col("final_url")).alias("final_host"),
    )


def classify_response(fetch_log: DataFrame) -> DataFrame:
    """fetch_id, doi, attempt, word, host for every distinct fetch."""
    f = distinct_fetches(fetch_log.select("fetch_id", "doi", "attempt", "status", "content_type", "final_url"))
    word = response_word(F.col("status"), F.col("content_type"))
    return f.select("fetch_id", "doi", "attempt", word.alias("word"), response_host(word, F.col("final_url")).alias("host"))


def pdf_responses(fetch_log: DataFrame) -> DataFrame:
    """fetch_id, doi, attempt, url of the fetches that are real PDF responses."""
    f = distinct_fetches(fetch_log.select("fetch_id", "doi", "attempt", "url", "status", "content_type"))
    return f.where(response_word(F.col("status"), F.col("content_type")) == "pdf").select(
        "fetch_id", "doi", "attempt", "url"
    )


_ATTEMPT_FIELDS = ("fetch_id", "status", "content_type", "error", "final_url", "downloaded_at", "processed_at")


def _earliest(attempt: int) -> Column:
    # min over a struct ordered by (started_at, fetch_id): the earliest attempt, ties by smaller id.
    fields = [F.col("started_at"), *[F.col(c) for c in _ATTEMPT_FIELDS]]
    return F.min(F.when(F.col("attempt") == attempt, F.struct(*fields)))


def first_success(fetch_log: DataFrame) -> DataFrame:
    """One row per distinct (doi, url) with the attempt that decides the item.

    first: earliest attempt-1 row. used_retry: it has no status and failed on its certificate.
    retry: earliest attempt-2 row, when used_retry. deciding: first when it has a status, else the
    retry when that has one, else null. One grouped aggregate with partial aggregation.

    Columns: doi, url, first_fetch_id, used_retry, retry_fetch_id, deciding_fetch_id, plus the
    deciding attempt's started_at, status, content_type, error, final_url, downloaded_at,
    processed_at (prefixed ``d_``) and the retry's status and error (``r_status``, ``r_error``).
    """
    g = fetch_log.groupBy("doi", "url").agg(_earliest(1).alias("first"), _earliest(2).alias("retry"))
    used_retry = F.coalesce(
        F.col("first.status").isNull() & F.col("first.error").startswith(CERTIFICATE_FAILURE), F.lit(False)
    )
    g = g.withColumn("used_retry", F.col("first").isNotNull() & used_retry)
    decided = (
        F.when(F.col("first.status").isNotNull(), F.col("first"))
        .when(F.col("used_retry") & F.col("retry.status").isNotNull(), F.col("retry"))
    )
    g = g.withColumn("_d", decided)
    return g.select(
        "doi",
        "url",
        F.col("first.fetch_id").alias("first_fetch_id"),
        "used_retry",
        F.when(F.col("used_retry"), F.col("retry.fetch_id")).alias("retry_fetch_id"),
        F.col("_d.fetch_id").alias("deciding_fetch_id"),
        F.col("_d.started_at").alias("d_started_at"),
        F.col("_d.status").alias("d_status"),
        F.col("_d.content_type").alias("d_content_type"),
        F.col("_d.error").alias("d_error"),
        F.col("_d.final_url").alias("d_final_url"),
        F.col("_d.downloaded_at").alias("d_downloaded_at"),
        F.col("_d.processed_at").alias("d_processed_at"),
        F.when(F.col("used_retry"), F.col("retry.status")).alias("r_status"),
        F.when(F.col("used_retry"), F.col("retry.content_type")).alias("r_content_type"),
        F.when(F.col("used_retry"), F.col("retry.error")).alias("r_error"),
    )


FIRST_SUCCESS_COLUMNS = ["doi", "url", "first_fetch_id", "used_retry", "retry_fetch_id", "deciding_fetch_id"]


def retry_outcomes(fetch_log: DataFrame) -> DataFrame:
    """doi, url, outcome, retry_error for every (doi, url) whose first attempt failed on its certificate."""
    fs = first_success(fetch_log).where(F.col("used_retry"))
    outcome = (
        F.when(F.col("retry_fetch_id").isNull(), "retry_missing")
        .when(F.col("r_status").isNull(), "retry_failed")
        .otherwise(response_word(F.col("r_status"), F.col("r_content_type")))
    )
    return fs.select("doi", "url", outcome.alias("outcome"), F.col("r_error").alias("retry_error"))


def retry_effectiveness(fetch_log: DataFrame) -> DataFrame:
    """Per requested host: cert_failures, missing, failed, pdf, other (the four sum to cert_failures)."""
    r = retry_outcomes(fetch_log).withColumn("host", url_host(F.col("url")))
    o = F.col("outcome")
    return r.groupBy("host").agg(
        F.count(F.lit(1)).alias("cert_failures"),
        F.count_if(o == "retry_missing").alias("missing"),
        F.count_if(o == "retry_failed").alias("failed"),
        F.count_if(o == "pdf").alias("pdf"),
        F.count_if(~o.isin("retry_missing", "retry_failed", "pdf")).alias("other"),
    )


def attach_response(usable: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Each usable line with the earliest attempt-1 fetch of its (key, chosen_url); lines without one stay."""
    first = fetch_log.where(F.col("attempt") == 1).groupBy("doi", "url").agg(
        F.min(F.struct("started_at", "fetch_id", "status", "content_type", "error")).alias("f")
    )
    joined = usable.join(
        first, (usable["key"] == first["doi"]) & (usable["chosen_url"] == first["url"]), "left"
    )
    return joined.select(
        "entry_id",
        F.col("f.fetch_id").alias("fetch_id"),
        F.col("f.status").alias("status"),
        F.col("f.content_type").alias("content_type"),
        F.col("f.error").alias("error"),
    )


def host_fetch_quality(fetch_log: DataFrame) -> DataFrame:
    """Per requested host, how first attempts ended; the five counts sum to fetches."""
    f = distinct_fetches(fetch_log.where(F.col("attempt") == 1).select("fetch_id", "url", "status", "content_type"))
    w = response_word(F.col("status"), F.col("content_type"))
    return f.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(w == "pdf").alias("pdf"),
        F.count_if(w == "not_pdf").alias("not_pdf"),
        F.count_if(w == "not_found").alias("not_found"),
        F.count_if(w == "bad_status").alias("bad_status"),
        F.count_if(w == "no_response").alias("no_response"),
    )


# Request time limits of the runs, in seconds: 20 on the sequential runs' retry, 30 on the concurrent runs.
REQUEST_LIMITS_S = (20, 30)


def host_download_times(fetch_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per requested host: fetches, downloaded, p50_s, p90_s, p99_s, over_20s, over_30s.

    Download time is downloaded_at - started_at of every distinct fetch (all attempts);
    ``downloaded`` counts fetches with both times. The quantiles are percentile_approx (rank error
    at most 1/accuracy of the host's downloads; a mergeable summary per task, so a host with a
    third of all fetches is still aggregated in parallel). over_Ns counts downloads that took longer
    than the N-second request limit: fetches a run with that limit would have cut off.
    """
    f = distinct_fetches(fetch_log.select("fetch_id", "url", "started_at", "downloaded_at"))
    secs = seconds_between(F.col("started_at"), F.col("downloaded_at"))
    g = f.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(secs).alias("downloaded"),
        F.percentile_approx(secs, [0.5, 0.9, 0.99], accuracy).alias("_q"),
        *[F.count_if(secs > F.lit(float(s))).alias(f"over_{s}s") for s in REQUEST_LIMITS_S],
    )
    return g.select(
        "host",
        "fetches",
        "downloaded",
        F.col("_q")[0].alias("p50_s"),
        F.col("_q")[1].alias("p90_s"),
        F.col("_q")[2].alias("p99_s"),
        *[f"over_{s}s" for s in REQUEST_LIMITS_S],
    )


def host_redirects(fetch_log: DataFrame) -> DataFrame:
    """host, final_host, fetches over fetches that got a response (final_url not null)."""
    f = distinct_fetches(fetch_log.where(F.col("final_url").isNotNull()).select("fetch_id", "url", "final_url"))
    return f.groupBy(url_host(F.col("url")).alias("host"), url_host(F.col("final_url")).alias("final_host")).agg(
        F.count(F.lit(1)).alias("fetches")
    )


def stage_elapsed(fetch_log: DataFrame) -> DataFrame:
    """Per doi: attempts, first_start, last_end, span_s from the log's own timestamps."""
    end = F.coalesce(F.col("processed_at"), F.col("downloaded_at"), F.col("started_at"))
    g = fetch_log.groupBy("doi").agg(
        F.count_distinct("fetch_id").alias("attempts"),
        F.min("started_at").alias("first_start"),
        F.max(end).alias("last_end"),
    )
    return g.select("doi", "attempts", "first_start", "last_end", seconds_between(F.col("first_start"), F.col("last_end")).alias("span_s"))


def run_clock(fetch_log: DataFrame) -> DataFrame:
    """One row: span_s of the whole capture run and its HH:MM:SS text (wraps at 24 hours)."""
    from mailtrail.functions.times import clock_text

    last = F.greatest(F.col("processed_at"), F.col("downloaded_at"), F.col("started_at"))
    g = fetch_log.agg(F.min("started_at").alias("_s"), F.max(last).alias("_e"))
    span = seconds_between(F.col("_s"), F.col("_e"))
    return g.select(span.alias("span_s"), clock_text(span).alias("clock"))


def host_fetch_sessions(fetch_log: DataFrame, gap_seconds: float = 600.0) -> DataFrame:
    """Bursts of fetch attempts per requested host, split by pauses longer than the gap.

    Scales with a hot host: the attempts are ranked within host by a range-partitioned sort (no
    task holds a whole host). Each attempt is paired with its neighbours by equi-joins on
    (host, rank +- 1), which marks session starts (long pause before) and ends (long pause
    after). Starts and ends alternate, so the k-th start and the k-th end of a host bound its
    k-th session: both are ranked among their own kind and joined on (host, k). The attempts of
    a session are the rank difference plus one (rows are distinct fetches).
    """
    rows = distinct_fetches(fetch_log.select("fetch_id", "url", "started_at")).select(
        "fetch_id", url_host(F.col("url")).alias("host"), "started_at"
    )
    ranked = rank_within(rows, ["host"], ["started_at", "fetch_id"], "_r")
    prev = ranked.select(F.col("host").alias("_ph"), (F.col("_r") + 1).alias("_pr"), F.col("started_at").alias("_prev"))
    nxt = ranked.select(F.col("host").alias("_nh"), (F.col("_r") - 1).alias("_nr"), F.col("started_at").alias("_next"))
    j = ranked.join(prev, ranked["host"].eqNullSafe(prev["_ph"]) & (ranked["_r"] == prev["_pr"]), "left")
    j = j.join(nxt, j["host"].eqNullSafe(nxt["_nh"]) & (j["_r"] == nxt["_nr"]), "left")
    gap = F.lit(int(round(gap_seconds * 1_000_000)))
    t = F.unix_micros(F.col("started_at"))
    is_start = F.col("_prev").isNull() | ((t - F.unix_micros(F.col("_prev"))) > gap)
    is_end = F.col("_next").isNull() | ((F.unix_micros(F.col("_next")) - t) > gap)
    flagged = j.select("host", "started_at", "_r", is_start.alias("_s"), is_end.alias("_e"))
    starts = rank_within(
        flagged.where("_s").select("host", F.col("_r").alias("_sr"), F.col("started_at").alias("session_start")),
        ["host"],
        ["_sr"],
        "_k",
    )
    ends = rank_within(
        flagged.where("_e").select(F.col("host").alias("_eh"), F.col("_r").alias("_er"), F.col("started_at").alias("session_end")),
        ["_eh"],
        ["_er"],
        "_ek",
    )
    sessions = starts.join(ends, starts["host"].eqNullSafe(ends["_eh"]) & (starts["_k"] == ends["_ek"]), "inner")
    return sessions.select(
        "host", "session_start", "session_end", (F.col("_er") - F.col("_sr") + F.lit(1)).cast("long").alias("attempts")
    )


def host_load_refusals(fetch_log: DataFrame, window_seconds: float = 600.0) -> DataFrame:
    """host, load, fetches, refused: how refusals grow with the requests that a host got just before.

    The load of a fetch is the number of other fetches of its host that started at most ``window_seconds``
    before it, or at the same instant. Refused are bad statuses and missing answers, but not certificate
    failures. Time is cut into stretches of one window, and a fetch is also seen in the stretch after its
    own, so a host with a third of all fetches is counted in many tasks.
    """
    width = int(round(window_seconds * 1_000_000))
    f = distinct_fetches(fetch_log.select("fetch_id", "url", "started_at", "status", "content_type", "error"))
    word = response_word(F.col("status"), F.col("content_type"))
    certificate = F.coalesce(F.col("error").startswith(CERTIFICATE_FAILURE), F.lit(False))
    rows = f.select(
        url_host(F.col("url")).alias("host"),
        F.unix_micros("started_at").alias("t"),
        ((word == "bad_status") | (word == "no_response") & ~certificate).alias("refused"),
    ).where("host is not null")
    seen = rows.withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("stretch", F.expr(f"t div {width} + ahead"))
    just_before = Window.partitionBy("host", "stretch").orderBy("t").rangeBetween(1 - width, 0)
    loads = seen.withColumn("load", F.count(F.lit(1)).over(just_before) - 1).where("ahead = 0")
    return loads.groupBy("host", "load").agg(F.count(F.lit(1)).alias("fetches"), F.count_if("refused").alias("refused"))
