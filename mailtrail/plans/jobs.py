"""Whole jobs: read the inputs, run the plan, write the outputs.

Every job takes its input tables and output locations as arguments, reads with declared
schemas and makes no network call. Intermediate tables go below the session's checkpoint
folder (see ``mailtrail.session``).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail.operators import contacts as C
from mailtrail.operators import hidden as H
from mailtrail.operators import landing as L
from mailtrail.operators import metadata as ME
from mailtrail.operators import outcomes as O
from mailtrail.operators import pages as P
from mailtrail.operators import people as PE
from mailtrail.operators import sheet as S
from mailtrail.operators.ranking import global_rank, rank_within
from mailtrail.functions.keys import hex_md5_order
from mailtrail.functions.urls import url_host
from mailtrail.session import Scratch, scratch_path
from mailtrail.sources import Tables

# Header of the contacts sheet the runs write: address, origin, item.
CSV_HEADER = ("emails", "origem", "ordem doi")


def materialize(df: DataFrame, name: str, scratch: Scratch | None = None) -> DataFrame:
    """Write a narrow intermediate table below the checkpoint folder and read it back (cuts lineage).

    With ``scratch`` the folder is removed when that job's scratch set closes.
    """
    path = scratch.path(name) if scratch is not None else scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class BatchResult:
    contacts: DataFrame
    outcomes: DataFrame
    masked: DataFrame | None


def extraction_frames(
    t: Tables, needle: str = ME.DEFAULT_NEEDLE, materialize_pages: bool = True, scratch: Scratch | None = None
):
    """(items, facts): per-line decisions and per-page facts, the shared inputs of every output.

    With materialize_pages the page facts (ids, flags and the match arrays; no text) are written
    once, so the e-mail pattern runs once per page for all outputs.
    """
    facts = P.page_facts(t.pdf_pages)
    if materialize_pages:
        facts = materialize(facts, "page-facts", scratch)
    items = O.decide_items(t.doi_list, t.oa_metadata, t.fetch_log, t.pdf_pages, needle)
    return items, facts


def run_batch(
    spark: SparkSession,
    tables: Tables,
    contacts_path: str,
    outcomes_path: str,
    masked_path: str | None = None,
    needle: str = ME.DEFAULT_NEEDLE,
) -> BatchResult:
    """The batch extraction job: contacts with provenance, one outcome per sheet line, masked contacts.

    Targets are replaced, never appended to. The intermediate page facts and item decisions are
    removed once the outputs are written.
    """
    with Scratch(spark) as scratch:
        items, facts = extraction_frames(tables, needle, scratch=scratch)
        items = materialize(items, "items", scratch)
        contacts = C.document_contacts(items, facts)
        outcomes = O.with_email_counts(items, facts).select(*O.OUTCOME_COLUMNS)
        contacts.write.mode("overwrite").parquet(contacts_path)
        outcomes.write.mode("overwrite").parquet(outcomes_path)
    masked = None
    if masked_path:
        C.masked_contacts(spark.read.parquet(contacts_path)).write.mode("overwrite").parquet(masked_path)
        masked = spark.read.parquet(masked_path)
    return BatchResult(spark.read.parquet(contacts_path), spark.read.parquet(outcomes_path), masked)


def write_contacts(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the target with the contacts table and read it back with the same schema."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').option("encoding", "UTF-8").csv(path)
        return df.sparkSession.read.schema(df.schema).option("header", True).option("escape", '"').csv(path)
    writer.format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)


def write_contacts_sheet(rows: DataFrame, path: str) -> None:
    """A headed UTF-8 CSV with the runs' header: emails, origem, ordem doi (address, origin, item)."""
    sheet = rows.select(
        F.col("email").alias(CSV_HEADER[0]), F.col("origin").alias(CSV_HEADER[1]), F.col("item").alias(CSV_HEADER[2])
    )
    sheet.write.mode("overwrite").option("header", True).option("escape", '"').option("encoding", "UTF-8").csv(path)


#: A sheet reads back as it was written: a null field is left out, an empty one is quoted, and text keeps its
#: line breaks and outer blanks.
SHEET_OPTIONS = {
    "header": True, "encoding": "UTF-8", "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1, "lineSep": "\n",
}


def write_sheet(df: DataFrame, path: str) -> DataFrame:
    """Replace the target with ``df`` as headed UTF-8 CSV files and return them as read back."""
    df.write.mode("overwrite").options(**SHEET_OPTIONS, nullValue="", emptyValue='""').csv(path)
    # The reader gives a field that was left out this value first, so it must differ from the empty text.
    return df.sparkSession.read.schema(df.schema).options(**SHEET_OPTIONS, nullValue="\x00", emptyValue="").csv(path)


def run_landing_pages(
    t: Tables, contacts_path: str, outcomes_path: str, environment: str = "residential", needle: str = ME.DEFAULT_NEEDLE
) -> DataFrame:
    """Write the publisher-page branch's contacts and, beside them, how each of its lines ended; return the latter."""
    L.landing_page_contacts(t.doi_list, t.oa_metadata, t.landing_pages, environment, needle).write.mode("overwrite").parquet(contacts_path)
    outcomes = L.landing_page_outcomes(t.doi_list, t.oa_metadata, t.landing_pages, environment, needle)
    outcomes.write.mode("overwrite").parquet(outcomes_path)
    return outcomes.sparkSession.read.schema(outcomes.schema).parquet(outcomes_path)


def run_complete_contacts(t: Tables, path: str, needle: str = ME.DEFAULT_NEEDLE) -> DataFrame:
    """Write every contact of the sheet from all sources as one table: key, address, source."""
    spark = t.doi_list.sparkSession
    with Scratch(spark) as scratch:
        items, facts = extraction_frames(t, needle, materialize_pages=False)
        items = materialize(items, "items", scratch)
        documents = C.document_contacts(items, facts)
        chosen = items.where(F.col("status").isin(*O.PDF_STATUSES)).select("key", F.col("deciding_fetch_id").alias("fetch_id")).distinct()
        recovered = H.missed_addresses(t.pdf_pages).join(chosen, "fetch_id")
        pages = [L.landing_page_contacts(t.doi_list, t.oa_metadata, t.landing_pages, e, needle) for e in ME.ENVIRONMENTS]
        complete = PE.complete_contacts(documents, recovered, pages[0].unionByName(pages[1]))
        complete.write.mode("overwrite").parquet(path)
    return spark.read.schema(complete.schema).parquet(path)


def tables_until(t: Tables, instant: str) -> Tables:
    """The tables as they stood at an instant (a timestamp text in UTC): rows dated later are left out."""
    at = F.timestamp_seconds(F.lit(_epoch_seconds(instant)))
    return replace(
        t,
        doi_list=t.doi_list.where(F.col("added_at") <= at),
        oa_metadata=t.oa_metadata.where(F.col("looked_up_at") <= at),
        fetch_log=t.fetch_log.where(F.col("started_at") <= at),
        pdf_pages=t.pdf_pages.where(F.col("extracted_at") <= at),
    )


def _epoch_seconds(instant: str) -> float:
    return datetime.fromisoformat(instant).replace(tzinfo=timezone.utc).timestamp()


def _only_lines(df: DataFrame, lines: DataFrame) -> DataFrame:
    return df.join(lines.select("entry_id"), "entry_id", "left_semi")


@dataclass(frozen=True)
class CappedFrames:
    """Inputs and per-line decisions of a capped run, cut down to its lines."""

    tables: Tables
    items: DataFrame
    facts: DataFrame


def capped_frames(t: Tables, lines: DataFrame, needle: str = ME.DEFAULT_NEEDLE) -> CappedFrames:
    """The capped lines' decisions and page facts, computed from their own share of every input.

    A line's decision depends only on its key's lookups, the fetches of its key and the pages of
    its deciding fetch. So the sheet, lookups, fetches and landing pages are cut to the capped
    lines' keys, and the pages to their deciding fetches, before anything is parsed, decided or
    matched. Keys and deciding fetches number at most n (the cap), so they are broadcast and each input
    is filtered where it is scanned: no page text, metadata body or markup is exchanged, however many
    pages one document has. The page-failure cut uses every fetch of those keys, which has no such
    bound, so it is left to AQE; it reads only the narrow (fetch_id, page_no, error) columns.
    """
    sheet = _only_lines(t.doi_list, lines)
    keys = F.broadcast(S.sheet_keys(sheet).where(F.col("key").isNotNull()).select(F.col("key").alias("doi")).distinct())
    meta = t.oa_metadata.join(keys, "doi", "left_semi")
    fetches = t.fetch_log.join(keys, "doi", "left_semi")
    landing = t.landing_pages.join(keys, "doi", "left_semi")
    # Page failures are read from the narrow (fetch_id, page_no, error) columns of these fetches.
    failures = t.pdf_pages.join(fetches.select("fetch_id"), "fetch_id", "left_semi")
    cut = Tables(sheet, meta, fetches, failures, landing)
    items = O.decide_items(sheet, meta, fetches, failures, needle)
    deciding = items.where(F.col("deciding_fetch_id").isNotNull()).select(F.col("deciding_fetch_id").alias("fetch_id"))
    facts = P.page_facts(t.pdf_pages.join(F.broadcast(deciding), "fetch_id", "left_semi"))
    return CappedFrames(cut, items, facts)


def sequential_capped_run(
    t: Tables, n: int = 20, environment: str = "residential", needle: str = ME.DEFAULT_NEEDLE
) -> DataFrame:
    """The sequential run: first n sheet lines, both branches, ordinal labels, pages before a failure kept.

    Columns: entry_id, item, email, origin, page_no, match_no; ordered by ordinal, page_no (page
    rows first), match_no.
    """
    lines = S.first_n_keys(t.doi_list, n)
    c = capped_frames(t, lines, needle)
    docs = C.document_contacts(c.items, c.facts, keep_pages_before_failure=True)
    page = L.landing_page_contacts(c.tables.doi_list, c.tables.oa_metadata, c.tables.landing_pages, environment, needle)
    both = docs.select("entry_id", "email", "origin", "page_no", "match_no").unionByName(
        page.select(
            "entry_id", "email", "origin", F.lit(None).cast("int").alias("page_no"), F.col("contact_no").alias("match_no")
        )
    )
    labelled = both.join(lines.select("entry_id", "ordinal"), "entry_id", "inner")
    return labelled.orderBy("ordinal", F.col("page_no").asc_nulls_first(), "match_no").select(
        "entry_id", S.ordinal_label("ordinal").alias("item"), "email", "origin", "page_no", "match_no"
    )


def run_sequential_capped(
    t: Tables, path: str, n: int = 20, environment: str = "residential", needle: str = ME.DEFAULT_NEEDLE
) -> DataFrame:
    """Write the sequential run's rows as one table, replacing the target, and return them in row order.

    The table has no index column: its part files follow the row order (the rows are range
    partitioned by the sort), so no single task has to hold a line with very many rows. The
    returned frame restores the order from the item label, which carries the line's ordinal.
    """
    rows = sequential_capped_run(t, n, environment, needle)
    rows.write.mode("overwrite").parquet(path)
    back = rows.sparkSession.read.schema(rows.schema).parquet(path)
    ordinal = F.regexp_extract(F.col("item"), r"^([0-9]+)", 1).cast("long")
    return back.orderBy(ordinal, F.col("page_no").asc_nulls_first(), "match_no")


def shuffled_capped_run(t: Tables, n: int = 50, seed: int = 42, needle: str = ME.DEFAULT_NEEDLE):
    """The latest run: seeded order, first n lines, document branch only; (contacts, outcomes)."""
    lines = S.first_n_shuffled(t.doi_list, n, seed)
    c = capped_frames(t, lines, needle)
    contacts = C.document_contacts(c.items, c.facts)
    outcomes = O.with_email_counts(c.items, c.facts).select(*O.OUTCOME_COLUMNS)
    return contacts, outcomes


def run_shuffled_capped(
    spark: SparkSession, t: Tables, sheet_path: str, outcomes_path: str, n: int = 50, seed: int = 42
) -> DataFrame:
    """Write the shuffled run's contacts sheet (key as the item column) and its outcomes; return the contacts."""
    contacts, outcomes = shuffled_capped_run(t, n, seed)
    contacts = materialize(contacts, "shuffled-run")
    write_contacts_sheet(contacts.withColumn("item", F.col("key")), sheet_path)
    outcomes.write.mode("overwrite").parquet(outcomes_path)
    return contacts


def resolved_cap_run(t: Tables, n: int = 50, needle: str = ME.DEFAULT_NEEDLE) -> DataFrame:
    """First n resolving lines, numbered after the lookup; pages before a failure kept.

    Columns: entry_id, item, email, origin, page_no, match_no.
    """
    lines = ME.first_n_resolved(t.doi_list, t.oa_metadata, n)
    c = capped_frames(t, lines, needle)
    docs = C.document_contacts(c.items, c.facts, keep_pages_before_failure=True)
    j = docs.join(lines.select("entry_id", "ordinal"), "entry_id", "inner")
    return j.select("entry_id", S.ordinal_label("ordinal").alias("item"), "email", "origin", "page_no", "match_no")


def validate_key_sheet(doi_list: DataFrame, checks_path: str, quarantine_path: str) -> DataFrame:
    """Flag every sheet line and write lines with a check other than 'ok' or 'repeated' to quarantine."""
    checks = S.key_sheet_validation(doi_list)
    checks.write.mode("overwrite").parquet(checks_path)
    written = doi_list.sparkSession.read.schema(checks.schema).parquet(checks_path)
    bad = written.where(~F.col("check").isin("ok", "repeated")).select("entry_id")
    doi_list.join(bad, "entry_id", "left_semi").write.mode("overwrite").parquet(quarantine_path)
    return written


def ingest_metadata_snapshot(oa_metadata: DataFrame, snapshot_path: str, quarantine_path: str) -> DataFrame:
    """Write the typed snapshot (one record per found, parsed key) and quarantine unparsable bodies."""
    snapshot, quarantine = ME.metadata_snapshot(oa_metadata)
    snapshot.write.mode("overwrite").parquet(snapshot_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return oa_metadata.sparkSession.read.schema(snapshot.schema).parquet(snapshot_path)


def host_interleave(t: Tables, seed: int = 42, needle: str = ME.DEFAULT_NEEDLE) -> DataFrame:
    """entry_id, host, round, position: every host's k-th item before any host's (k+1)-th.

    round is the rank within the host by md5(seed|key), entry_id; position the rank over all rows by
    round, md5, entry_id. Both ranks come from range-partitioned sorts, so the hot repository host
    is spread over many tasks instead of one window partition.
    """
    usable = ME.usable_items(t.doi_list, t.oa_metadata, needle)
    rows = usable.select(
        "entry_id", url_host(F.col("chosen_url")).alias("host"), hex_md5_order(seed, F.col("key")).alias("_h")
    )
    rounds = rank_within(rows, ["host"], ["_h", "entry_id"], "round")
    return global_rank(rounds, ["round", "_h", "entry_id"], "position").select("entry_id", "host", "round", "position")


def _adjacent_same_host(positions: DataFrame, order: str) -> DataFrame:
    """order, items, pairs, same_host_pairs of one numbered order (entry_id, host, position).

    Neighbours meet in an equi-join of position p with position p + 1 (hash-partitioned on the
    position, no global window). A pair shares a host only when both hosts are known and equal.
    """
    a = positions.select(F.col("position").alias("_p"), F.col("host").alias("_h1"))
    b = positions.select((F.col("position") - 1).alias("_p"), F.col("host").alias("_h2"))
    pairs = a.join(b, "_p").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.coalesce(F.col("_h1") == F.col("_h2"), F.lit(False))).alias("same")
    )
    items = positions.agg(F.count(F.lit(1)).alias("items"))
    return items.select(
        F.lit(order).alias("order"), "items", pairs.select("pairs").scalar().alias("pairs"),
        pairs.select("same").scalar().alias("same_host_pairs"),
    )


def shuffle_host_spread(t: Tables, seed: int = 42, needle: str = ME.DEFAULT_NEEDLE) -> DataFrame:
    """How often neighbouring usable items share a host, in three orders of the same items.

    Columns: order ('sheet', 'seeded', 'interleave'), items, pairs (items - 1), same_host_pairs,
    share (same_host_pairs / pairs), random_share, fewest_same_host_pairs. The seeded order is
    meant to keep neighbours on different hosts; random_share is the share a uniformly random
    order gives on average, sum over hosts of c(c - 1) / (n(n - 1)); fewest_same_host_pairs is the
    least any order can reach, max(0, 2m - n - 1) for a largest host of m items (its items split
    by all others). Items without a host count as hosts of their own. When one host holds most
    items, the interleave ends in a run of that host and can do worse than a random order.
    """
    usable = ME.usable_items(t.doi_list, t.oa_metadata, needle)
    rows = materialize(
        usable.select("entry_id", url_host(F.col("chosen_url")).alias("host"), hex_md5_order(seed, F.col("key")).alias("_h")),
        "spread-items",
    )
    sheet = global_rank(rows, ["entry_id"], "position")
    seeded = global_rank(rows, ["_h", "entry_id"], "position")
    interleave = global_rank(rank_within(rows, ["host"], ["_h", "entry_id"], "_round"), ["_round", "_h", "entry_id"], "position")
    per_host = rows.where(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("c"))
    host_stats = per_host.agg(F.sum(F.col("c") * (F.col("c") - 1)).cast("double").alias("s"), F.max("c").alias("m"))
    same_random, largest = host_stats.select("s").scalar(), host_stats.select("m").scalar()
    both = (
        _adjacent_same_host(sheet, "sheet")
        .unionByName(_adjacent_same_host(seeded, "seeded"))
        .unionByName(_adjacent_same_host(interleave, "interleave"))
    )
    n = F.col("items").cast("double")
    return both.select(
        "order",
        F.col("items").cast("long").alias("items"),
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.coalesce(F.col("same_host_pairs"), F.lit(0)).cast("long").alias("same_host_pairs"),
        F.try_divide(F.col("same_host_pairs"), F.col("pairs")).alias("share"),
        F.when(n > 1, F.coalesce(same_random, F.lit(0.0)) / (n * (n - 1))).alias("random_share"),
        F.greatest(F.lit(0), F.coalesce(largest, F.lit(0)) * 2 - F.col("items") - 1).cast("long").alias("fewest_same_host_pairs"),
    )
