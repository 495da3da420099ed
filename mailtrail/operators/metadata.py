"""Metadata lookups: latest answer per key, parsed fields, resolution, exclusion and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.functions import metadata as M
from mailtrail.operators.joins import left_join_spread
from mailtrail.operators.sheet import sheet_keys

DEFAULT_NEEDLE = "Elsevier"
ENVIRONMENTS = ("institutional", "residential")


def latest_lookups(oa_metadata: DataFrame) -> DataFrame:
    """doi, lookup_id, looked_up_at, http_status of the lookup with the greatest (looked_up_at, lookup_id).

    Narrow: the body stays out of the shuffle. A grouped max over a struct ordered by
    (looked_up_at, lookup_id), combined on the map side, so a key looked up many times costs one
    row per task in the shuffle.
    """
    latest = oa_metadata.groupBy("doi").agg(F.max(F.struct("looked_up_at", "lookup_id", "http_status")).alias("_m"))
    return latest.select("doi", "_m.lookup_id", "_m.looked_up_at", "_m.http_status")


def latest_metadata(oa_metadata: DataFrame) -> DataFrame:
    """One row per doi: the lookup with the greatest (looked_up_at, lookup_id), all its columns.

    The choice is made on narrow columns; the chosen rows' bodies are joined back by lookup id.
    """
    bodies = oa_metadata.select("lookup_id", "body")
    return latest_lookups(oa_metadata).join(bodies, "lookup_id", "inner").select(
        "doi", "lookup_id", "looked_up_at", "http_status", "body"
    )


def parse_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Add parsed, publisher_state, publisher, location_state, pdf_link_state, pdf_url, landing_url, chosen_url.

    Unparsed bodies (not a JSON object) get parsed = false and all other columns null. Each body
    is parsed once into a VARIANT column that every field reads.
    """
    v, loc = F.col("_v"), F.col("_loc")

    def when_ok(c):
        return F.when(F.col("parsed"), c)

    loc_is_obj = M.is_object(loc)
    return (
        df.withColumn("_v", M.parse_body(F.col(body)))
        .withColumn("parsed", M.is_object(v))
        .withColumn("_loc", F.variant_get(v, "$.best_oa_location", "variant"))
        .withColumn("publisher_state", when_ok(M.field_state(v, "$.publisher")))
        .withColumn("publisher", when_ok(M.string_field(v, "$.publisher")))
        .withColumn("location_state", when_ok(M.field_state(v, "$.best_oa_location")))
        .withColumn("pdf_link_state", when_ok(F.when(loc_is_obj, M.field_state(loc, "$.url_for_pdf"))))
        .withColumn("pdf_url", when_ok(F.when(loc_is_obj, M.string_field(loc, "$.url_for_pdf"))).cast("string"))
        .withColumn("landing_url", when_ok(F.when(loc_is_obj, M.string_field(loc, "$.url"))).cast("string"))
        .withColumn("chosen_url", M.first_usable_url(F.col("pdf_url"), F.col("landing_url")))
        .drop("_v", "_loc")
    )


def location_candidates(oa_metadata: DataFrame) -> DataFrame:
    """lookup_id, candidate_no, candidate_url, host_type for every entry of a found body's
    ``oa_locations`` array.

    candidate_no is the 1-based position in the array; candidate_url the entry's PDF link, else
    its landing link (the chosen_url rule); host_type the entry's text field. Fields that are not
    strings count as absent. Bodies are parsed on the map side; only these narrow rows leave it.
    """
    found = oa_metadata.where(F.col("http_status") == 200).select("lookup_id", M.parse_body(F.col("body")).alias("_v"))
    entries = F.try_variant_get(F.col("_v"), "$.oa_locations", "array<variant>")
    # Outer form plus a position filter (JSON-null entries keep their row): no inferred size
    # filter that would parse the body a second time.
    rows = found.select("lookup_id", F.posexplode_outer(entries).alias("_pos", "_loc")).where(F.col("_pos").isNotNull())
    loc = F.col("_loc")
    return rows.select(
        "lookup_id",
        (F.col("_pos") + 1).cast("int").alias("candidate_no"),
        M.first_usable_url(M.string_field(loc, "$.url_for_pdf"), M.string_field(loc, "$.url")).alias("candidate_url"),
        M.string_field(loc, "$.host_type").alias("host_type"),
    )


METADATA_COLUMNS = ["parsed", "publisher_state", "publisher", "location_state", "pdf_url", "landing_url", "chosen_url"]
FIELD_COLUMNS = [*METADATA_COLUMNS, "pdf_link_state"]


def latest_found_fields(oa_metadata: DataFrame) -> DataFrame:
    """doi, lookup_id, looked_up_at and the parsed fields of every key whose latest lookup is found.

    Same rows as parsing ``latest_metadata`` where http_status = 200, but the JSON body is parsed
    on the map side, before the shuffle, and only the narrow fields travel through the grouped
    max: the body text never enters an exchange. Bodies of 404 answers are not parsed at all.
    """
    found = F.col("http_status") == 200
    narrow = parse_fields(
        oa_metadata.select("doi", "lookup_id", "looked_up_at", "http_status", F.when(found, F.col("body")).alias("body"))
    )
    latest = narrow.groupBy("doi").agg(
        F.max(F.struct("looked_up_at", "lookup_id", "http_status", *FIELD_COLUMNS)).alias("_m")
    )
    return latest.where(F.col("_m.http_status") == 200).select(
        "doi", "_m.lookup_id", "_m.looked_up_at", *[F.col(f"_m.{c}").alias(c) for c in FIELD_COLUMNS]
    )


def metadata_fields(oa_metadata: DataFrame) -> DataFrame:
    """Parsed fields of the latest found lookup of every doi."""
    return latest_found_fields(oa_metadata).select("doi", *METADATA_COLUMNS)


def resolved_lines(doi_list: DataFrame, oa_metadata: DataFrame) -> DataFrame:
    """entry_id, key, lookup_id for every line whose key has a latest lookup with status 200."""
    found = latest_lookups(oa_metadata).where(F.col("http_status") == 200).select(F.col("doi").alias("key"), "lookup_id")
    keys = sheet_keys(doi_list).where(F.col("key").isNotNull())
    return keys.join(found, "key", "inner").select("entry_id", "key", "lookup_id")


def resolve_keys(doi_list: DataFrame, oa_metadata: DataFrame) -> DataFrame:
    """entry_id, key, lookup_id, body: resolved lines with the body of their latest lookup."""
    bodies = oa_metadata.select("lookup_id", "body")
    return resolved_lines(doi_list, oa_metadata).join(bodies, "lookup_id", "inner").select(
        "entry_id", "key", "lookup_id", "body"
    )


def missed_keys(doi_list: DataFrame, oa_metadata: DataFrame) -> DataFrame:
    """entry_id, key, reason ('no_key', 'never_looked_up', 'not_found') for lines that do not resolve."""
    latest = latest_lookups(oa_metadata).select(F.col("doi").alias("key"), "http_status")
    joined = left_join_spread(sheet_keys(doi_list), latest.withColumnRenamed("key", "_known"), "key", "_known", "entry_id")
    reason = (
        F.when(F.col("key").isNull(), "no_key")
        .when(F.col("http_status").isNull(), "never_looked_up")
        .when(F.col("http_status") != 200, "not_found")
    )
    return joined.select("entry_id", "key", reason.alias("reason")).where(F.col("reason").isNotNull())


def line_metadata(doi_list: DataFrame, oa_metadata: DataFrame) -> DataFrame:
    """Every sheet line with its resolution and parsed metadata fields.

    Columns: entry_id, key, resolved, lookup_id, parsed, publisher_state, publisher, location_state,
    pdf_url, landing_url, chosen_url, pdf_link_state. Unresolved lines carry nulls.
    """
    fields = latest_found_fields(oa_metadata).select(F.col("doi").alias("key"), "lookup_id", *FIELD_COLUMNS)
    joined = left_join_spread(sheet_keys(doi_list), fields.withColumnRenamed("key", "_known"), "key", "_known", "entry_id").drop("_known")
    return joined.withColumn("resolved", F.col("lookup_id").isNotNull())


# What a body without a publisher field means: "keep" reads it as '' (the line goes on), "fail" as
# an error (the line fails).
MISSING_PUBLISHER = ("keep", "fail")


def publisher_text(on_missing: str = "keep") -> F.Column:
    """The publisher as the runs test it: its text; '' when missing (null with on_missing='fail');
    null when JSON null or unparsed. A null publisher makes the line fail."""
    if on_missing not in MISSING_PUBLISHER:
        raise ValueError(f"on_missing must be one of {MISSING_PUBLISHER}")
    if on_missing == "fail":
        return F.when(F.col("publisher_state") != "missing", F.col("publisher"))
    return F.when(F.col("publisher_state") == "missing", F.lit("")).otherwise(F.col("publisher"))


def exclude_publisher(
    doi_list: DataFrame, oa_metadata: DataFrame, needle: str = DEFAULT_NEEDLE, on_missing: str = "keep"
) -> DataFrame:
    """Resolved, parsed lines whose publisher does not contain the needle (case-sensitive, no trim).

    A missing publisher is '' and kept (dropped with on_missing='fail'); a JSON-null publisher or an
    unparsed body drops the line. The filter runs on metadata only, before anything is fetched.
    """
    lines = line_metadata(doi_list, oa_metadata).where(F.col("resolved") & F.col("parsed"))
    pub = publisher_text(on_missing)
    return lines.where(pub.isNotNull() & ~F.contains(pub, F.lit(needle))).select(
        "entry_id", "key", pub.alias("publisher"), "chosen_url"
    )


def usable_items(
    doi_list: DataFrame, oa_metadata: DataFrame, needle: str = DEFAULT_NEEDLE, on_missing: str = "keep"
) -> DataFrame:
    """entry_id, key, chosen_url: not excluded and with a document URL."""
    return exclude_publisher(doi_list, oa_metadata, needle, on_missing).where(F.col("chosen_url").isNotNull()).select(
        "entry_id", "key", "chosen_url"
    )


def route(needle: str = DEFAULT_NEEDLE, environment: str = "residential", on_missing: str = "keep") -> F.Column:
    """Branch of a resolved line: null (unparsed / JSON-null publisher), 'page_<env>', 'document' or 'none'."""
    if environment not in ENVIRONMENTS:
        raise ValueError(f"environment must be one of {ENVIRONMENTS}")
    pub = publisher_text(on_missing)
    return (
        F.when(~F.col("parsed") | pub.isNull(), F.lit(None).cast("string"))
        .when(F.contains(pub, F.lit(needle)), F.lit("page_" + environment))
        .when(F.col("chosen_url").isNotNull(), F.lit("document"))
        .otherwise(F.lit("none"))
    )


def route_items(
    doi_list: DataFrame,
    oa_metadata: DataFrame,
    needle: str = DEFAULT_NEEDLE,
    environment: str = "residential",
    on_missing: str = "keep",
) -> DataFrame:
    """entry_id, key, branch for every resolved line; the publisher test comes before the URL choice."""
    lines = line_metadata(doi_list, oa_metadata).where(F.col("resolved"))
    return lines.select("entry_id", "key", route(needle, environment, on_missing).alias("branch"))


def error_isolation(doi_list: DataFrame, oa_metadata: DataFrame) -> DataFrame:
    """entry_id, key, check for every resolved line, none lost, whatever the body holds.

    check: 'not_json' (not a JSON object), 'publisher_null', 'location_not_object', else 'ok'.
    The check is made per found lookup on the map side, where the body is read; only the lookup
    id and the check word are joined to the lines, so no body is shuffled.
    """
    found = oa_metadata.where(F.col("http_status") == 200).withColumn("_v", M.parse_body(F.col("body")))
    v = F.col("_v")
    loc = F.variant_get(v, "$.best_oa_location", "variant")
    check = (
        F.when(~M.is_object(v), "not_json")
        .when(M.field_state(v, "$.publisher") == "null", "publisher_null")
        .when(loc.isNotNull() & ~F.is_variant_null(loc) & ~M.is_object(loc), "location_not_object")
        .otherwise("ok")
    )
    checks = found.select("lookup_id", check.alias("check"))
    return resolved_lines(doi_list, oa_metadata).join(checks, "lookup_id", "inner").select("entry_id", "key", "check")


def attempted_count(doi_list: DataFrame, oa_metadata: DataFrame) -> DataFrame:
    """One row: all_lines (every sheet line) and resolved_lines (lines of resolve_keys)."""
    resolved = resolved_lines(doi_list, oa_metadata).agg(F.count(F.lit(1)))
    total = doi_list.agg(F.count(F.lit(1)).alias("all_lines"))
    # Both counts are partial/final aggregates; the second enters as a scalar subquery.
    return total.select("all_lines", resolved.scalar().alias("resolved_lines"))


def first_n_resolved(doi_list: DataFrame, oa_metadata: DataFrame, n: int = 50) -> DataFrame:
    """The n resolving lines with the smallest entry_id, numbered 1..n among resolving lines only."""
    top = resolved_lines(doi_list, oa_metadata).select("entry_id", "key").orderBy("entry_id").limit(n)
    return top.select("entry_id", F.row_number().over(Window.orderBy("entry_id")).cast("long").alias("ordinal"), "key")


def publisher_exclusion_report(doi_list: DataFrame, oa_metadata: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """publisher, lines, excluded, with_url over resolved lines with parsed bodies."""
    lines = line_metadata(doi_list, oa_metadata).where(F.col("resolved") & F.col("parsed"))
    pub = publisher_text()
    grouped = lines.groupBy(pub.alias("publisher")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("chosen_url").alias("with_url")
    )
    return grouped.select(
        "publisher", "lines", F.contains(F.col("publisher"), F.lit(needle)).alias("excluded"), "with_url"
    )


def metadata_changes(oa_metadata: DataFrame) -> DataFrame:
    """Keys whose latest lookup differs from the one before it in status or chosen URL.

    Both lookups come from grouped max aggregates (the latest, then the latest of the rest), so no
    key's history is ever collected into one task.
    """
    # Only found answers carry a URL, so only their bodies are parsed.
    found_body = F.when(F.col("http_status") == 200, F.col("body")).alias("body")
    chosen = parse_fields(oa_metadata.select("lookup_id", "doi", "looked_up_at", "http_status", found_body)).select(
        "lookup_id",
        "doi",
        "looked_up_at",
        "http_status",
        F.when(F.col("http_status") == 200, F.col("chosen_url")).alias("url"),
    )
    order = F.struct("looked_up_at", "lookup_id", "http_status", "url")
    latest = chosen.groupBy("doi").agg(F.max(order).alias("after"))
    rest = chosen.join(latest.select(F.col("after.lookup_id").alias("lookup_id")), "lookup_id", "left_anti")
    before = rest.groupBy("doi").agg(F.max(order).alias("before"))
    both = latest.join(before, "doi", "inner")
    changed = ~F.col("before.http_status").eqNullSafe(F.col("after.http_status")) | ~F.col("before.url").eqNullSafe(
        F.col("after.url")
    )
    return both.where(changed).select(
        "doi",
        F.col("before.http_status").alias("before_status"),
        F.col("after.http_status").alias("after_status"),
        F.col("before.url").alias("before_url"),
        F.col("after.url").alias("after_url"),
    )


def metadata_snapshot(oa_metadata: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot, quarantine): typed record per found and parsed key, and found bodies that do not parse.

    snapshot: doi, looked_up_at, publisher ('' when missing, null when JSON null), pdf_url,
    landing_url, chosen_url. quarantine: lookup_id, doi, body.
    """
    found = latest_found_fields(oa_metadata)
    snapshot = found.where(F.col("parsed")).select(
        "doi", "looked_up_at", publisher_text().alias("publisher"), "pdf_url", "landing_url", "chosen_url"
    )
    # Only the few unparsable bodies are fetched back, by lookup id. They are picked out on the map
    # side first (found answers whose body is not a JSON object), so the semi-join never moves
    # the bodies of good answers.
    bad = found.where(~F.col("parsed")).select("lookup_id")
    unparsed = oa_metadata.where((F.col("http_status") == 200) & ~M.is_object(M.parse_body(F.col("body"))))
    quarantine = unparsed.join(bad, "lookup_id", "left_semi").select("lookup_id", "doi", "body")
    return snapshot, quarantine
