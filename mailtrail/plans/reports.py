"""One function per report: ``report(spark, data_dir) -> DataFrame``.

Each reads the input tables (declared schemas) from ``data_dir`` and returns the lazily planned
result; nothing is collected. Parameters of the reports keep the defaults the runs used and can
be changed through the operator functions they wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail.operators import checks as CH
from mailtrail.operators import contacts as C
from mailtrail.operators import fetches as FE
from mailtrail.operators import hidden as H
from mailtrail.operators import landing as L
from mailtrail.operators import metadata as ME
from mailtrail.operators import outcomes as O
from mailtrail.operators import pages as P
from mailtrail.operators import people as PE
from mailtrail.operators import sheet as S
from mailtrail.sources import ARTICLE_AUTHORS, Tables, read_table


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables.read(spark, data_dir)


def _authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir.rstrip('/')}/article_authors.parquet", ARTICLE_AUTHORS)


def batch_contacts(t: Tables) -> DataFrame:
    """Contact rows of the batch job (a failed page drops its document)."""
    items = O.decide_items(t.doi_list, t.oa_metadata, t.fetch_log, t.pdf_pages)
    return C.document_contacts(items, P.page_facts(t.pdf_pages))


def outcomes_with_counts(t: Tables) -> DataFrame:
    return O.item_outcomes(t.doi_list, t.oa_metadata, t.fetch_log, t.pdf_pages, keep_internal=True)


# --- sheet -----------------------------------------------------------------------------------

def sheet_keys(spark, data_dir):
    return S.sheet_keys(_t(spark, data_dir).doi_list)


def ordinal_keys(spark, data_dir):
    return S.ordinal_keys(_t(spark, data_dir).doi_list)


def ordinal_label(spark, data_dir):
    return S.ordinal_labels(_t(spark, data_dir).doi_list)


def first_n_keys(spark, data_dir, n: int = 20):
    return S.first_n_keys(_t(spark, data_dir).doi_list, n)


def seeded_shuffle(spark, data_dir, seed: int = 42):
    return S.seeded_shuffle(_t(spark, data_dir).doi_list, seed)


def key_sheet_validation(spark, data_dir):
    return S.key_sheet_validation(_t(spark, data_dir).doi_list)


def lookup_url(spark, data_dir):
    return S.lookup_urls(_t(spark, data_dir).doi_list)


# --- metadata --------------------------------------------------------------------------------

def latest_metadata(spark, data_dir):
    return ME.latest_metadata(_t(spark, data_dir).oa_metadata)


def metadata_fields(spark, data_dir):
    return ME.metadata_fields(_t(spark, data_dir).oa_metadata)


def resolve_keys(spark, data_dir):
    t = _t(spark, data_dir)
    return ME.resolve_keys(t.doi_list, t.oa_metadata)


def missed_keys(spark, data_dir):
    t = _t(spark, data_dir)
    return ME.missed_keys(t.doi_list, t.oa_metadata)


def attempted_count(spark, data_dir):
    t = _t(spark, data_dir)
    return ME.attempted_count(t.doi_list, t.oa_metadata)


def first_n_resolved(spark, data_dir, n: int = 50):
    t = _t(spark, data_dir)
    return ME.first_n_resolved(t.doi_list, t.oa_metadata, n)


def exclude_publisher(spark, data_dir):
    t = _t(spark, data_dir)
    return ME.exclude_publisher(t.doi_list, t.oa_metadata).select("entry_id", "key", "publisher")


def usable_items(spark, data_dir):
    t = _t(spark, data_dir)
    return ME.usable_items(t.doi_list, t.oa_metadata)


def route_items(spark, data_dir):
    t = _t(spark, data_dir)
    return ME.route_items(t.doi_list, t.oa_metadata)


def error_isolation(spark, data_dir):
    t = _t(spark, data_dir)
    return ME.error_isolation(t.doi_list, t.oa_metadata)


def publisher_exclusion_report(spark, data_dir):
    t = _t(spark, data_dir)
    return ME.publisher_exclusion_report(t.doi_list, t.oa_metadata)


def metadata_changes(spark, data_dir):
    return ME.metadata_changes(_t(spark, data_dir).oa_metadata)


# --- fetches ---------------------------------------------------------------------------------

def url_parts(spark, data_dir):
    return FE.url_parts(_t(spark, data_dir).fetch_log)


def classify_response(spark, data_dir):
    return FE.classify_response(_t(spark, data_dir).fetch_log)


def pdf_responses(spark, data_dir):
    return FE.pdf_responses(_t(spark, data_dir).fetch_log)


def first_success(spark, data_dir):
    return FE.first_success(_t(spark, data_dir).fetch_log).select(*FE.FIRST_SUCCESS_COLUMNS)


def retry_outcomes(spark, data_dir):
    return FE.retry_outcomes(_t(spark, data_dir).fetch_log)


def retry_effectiveness(spark, data_dir):
    return FE.retry_effectiveness(_t(spark, data_dir).fetch_log)


def attach_response(spark, data_dir):
    t = _t(spark, data_dir)
    return FE.attach_response(ME.usable_items(t.doi_list, t.oa_metadata), t.fetch_log)


def host_fetch_quality(spark, data_dir):
    return FE.host_fetch_quality(_t(spark, data_dir).fetch_log)


def host_redirects(spark, data_dir):
    return FE.host_redirects(_t(spark, data_dir).fetch_log)


def host_download_times(spark, data_dir):
    return FE.host_download_times(_t(spark, data_dir).fetch_log)


def stage_elapsed(spark, data_dir):
    return FE.stage_elapsed(_t(spark, data_dir).fetch_log)


def run_clock(spark, data_dir):
    return FE.run_clock(_t(spark, data_dir).fetch_log)


def host_fetch_sessions(spark, data_dir, gap_seconds: float = 600.0):
    return FE.host_fetch_sessions(_t(spark, data_dir).fetch_log, gap_seconds)


def host_load_refusals(spark, data_dir, window_seconds: float = 600.0):
    return FE.host_load_refusals(_t(spark, data_dir).fetch_log, window_seconds)


# --- pages -----------------------------------------------------------------------------------

def document_pages(spark, data_dir):
    return P.document_pages(_t(spark, data_dir).pdf_pages)


def extract_emails(spark, data_dir):
    return P.extract_emails(_t(spark, data_dir).pdf_pages)


def match_counts(spark, data_dir):
    t = _t(spark, data_dir)
    return P.match_counts(FE.pdf_responses(t.fetch_log), P.page_facts(t.pdf_pages))


def page_error_drop(spark, data_dir):
    return P.page_error_drop(_t(spark, data_dir).pdf_pages)


def page_error_partial(spark, data_dir):
    return P.page_error_partial(_t(spark, data_dir).pdf_pages)


def approx_page_length_quantiles(spark, data_dir):
    return P.page_length_quantiles(_t(spark, data_dir).pdf_pages)


def missed_addresses(spark, data_dir):
    return H.missed_addresses(_t(spark, data_dir).pdf_pages)


def redacted_pages(spark, data_dir):
    return H.redacted_pages(_t(spark, data_dir).pdf_pages)


def address_locations(spark, data_dir, wanted: list[str] | None = None):
    """Where the sheet, the metadata, the page texts and the landing pages hold an address."""
    t = _t(spark, data_dir)
    texts = {
        "doi_list": (t.doi_list, "entry_id", "title"),
        "oa_metadata": (t.oa_metadata, "lookup_id", "body"),
        "pdf_pages": (t.pdf_pages, "fetch_id", "text"),
        "landing_pages": (t.landing_pages, "capture_id", "html"),
    }
    return H.address_locations(texts, wanted)


# --- landing pages ---------------------------------------------------------------------------

def html_emails(spark, data_dir):
    return L.html_emails(_t(spark, data_dir).landing_pages)


def selector_text(spark, data_dir):
    return L.selector_text(_t(spark, data_dir).landing_pages)


def landing_page_contacts(spark, data_dir, environment: str = "residential"):
    t = _t(spark, data_dir)
    return L.landing_page_contacts(t.doi_list, t.oa_metadata, t.landing_pages, environment)


def landing_page_outcomes(spark, data_dir, environment: str = "residential"):
    """Writes the branch's contacts and one outcome per line, failed pages included; returns the outcomes."""
    from mailtrail.plans.jobs import run_landing_pages
    from mailtrail.session import scratch_path

    t = _t(spark, data_dir)
    return run_landing_pages(t, scratch_path(spark, "page-contacts"), scratch_path(spark, "page-outcomes"), environment).drop("error")


# --- outcomes --------------------------------------------------------------------------------

def item_outcomes(spark, data_dir):
    t = _t(spark, data_dir)
    return O.item_outcomes(t.doi_list, t.oa_metadata, t.fetch_log, t.pdf_pages)


def elapsed_text(spark, data_dir):
    t = _t(spark, data_dir)
    return O.elapsed_text(O.decide_items(t.doi_list, t.oa_metadata, t.fetch_log, t.pdf_pages))


def outcome_log(spark, data_dir):
    t = _t(spark, data_dir)
    return O.outcome_log(outcomes_with_counts(t), S.ordinal_keys(t.doi_list))


def outcome_rollup(spark, data_dir):
    return O.outcome_rollup(item_outcomes(spark, data_dir))


def daily_outcome_counts(spark, data_dir):
    return O.daily_outcome_counts(outcomes_with_counts(_t(spark, data_dir)))


def slowest_items(spark, data_dir, k: int = 50):
    t = _t(spark, data_dir)
    return O.slowest_items(O.decide_items(t.doi_list, t.oa_metadata, t.fetch_log, t.pdf_pages), k)


def documents_without_contacts(spark, data_dir):
    t = _t(spark, data_dir)
    return O.documents_without_contacts(outcomes_with_counts(t), P.page_facts(t.pdf_pages))


def first_contact_page(spark, data_dir):
    t = _t(spark, data_dir)
    return O.first_contact_pages(outcomes_with_counts(t), P.page_facts(t.pdf_pages))


def yield_by_year(spark, data_dir):
    t = _t(spark, data_dir)
    return O.yield_by_year(outcomes_with_counts(t), t.doi_list)


def refetch_candidates(spark, data_dir):
    t = _t(spark, data_dir)
    items = O.decide_items(t.doi_list, t.oa_metadata, t.fetch_log, t.pdf_pages)
    return O.refetch_candidates(items, t.doi_list, t.oa_metadata)


def contacts_per_publisher(spark, data_dir):
    return O.contacts_per_publisher(outcomes_with_counts(_t(spark, data_dir)))


def revision_differences(spark, data_dir):
    t = _t(spark, data_dir)
    items = O.decide_items(t.doi_list, t.oa_metadata, t.fetch_log, t.pdf_pages)
    return CH.revision_differences(items, P.page_facts(t.pdf_pages), t.pdf_pages)


def capture_audit(spark, data_dir):
    t = _t(spark, data_dir)
    return CH.capture_audit(t.doi_list, t.oa_metadata, t.fetch_log, t.pdf_pages)


def resume_worklist(spark, data_dir):
    t = _t(spark, data_dir)
    return CH.resume_worklist(t.doi_list, t.oa_metadata, t.fetch_log, t.pdf_pages)


# --- contacts --------------------------------------------------------------------------------

def contact_extraction_batch(spark, data_dir):
    return batch_contacts(_t(spark, data_dir))


def union_origins(spark, data_dir):
    t = _t(spark, data_dir)
    pages = L.landing_page_contacts(t.doi_list, t.oa_metadata, t.landing_pages)
    return C.union_origins(batch_contacts(t), pages)


def distinct_contacts(spark, data_dir):
    return C.distinct_contacts(batch_contacts(_t(spark, data_dir)))


def suspicious_addresses(spark, data_dir):
    return C.suspicious_addresses(batch_contacts(_t(spark, data_dir)))


def masked_contacts(spark, data_dir):
    return C.masked_contacts(batch_contacts(_t(spark, data_dir)))


def contacts_by_domain(spark, data_dir):
    return C.contacts_by_domain(batch_contacts(_t(spark, data_dir)))


def top_email_domains(spark, data_dir, k: int = 20):
    return C.top_email_domains(batch_contacts(_t(spark, data_dir)), k)


def output_order(spark, data_dir):
    return C.output_order(batch_contacts(_t(spark, data_dir)))


def review_sample(spark, data_dir, per: int = 5, seed: int = 42):
    t = _t(spark, data_dir)
    items = O.decide_items(t.doi_list, t.oa_metadata, t.fetch_log, t.pdf_pages)
    rows = C.document_contacts(items, P.page_facts(t.pdf_pages))
    # The publisher field as parsed: null for bodies without one (those lines still have contacts).
    pubs = items.select("entry_id", F.col("metadata_publisher").alias("publisher"))
    return C.review_sample(rows.join(pubs, "entry_id", "inner"), per, seed)


def approx_distinct_addresses(spark, data_dir):
    return C.approx_distinct_addresses(batch_contacts(_t(spark, data_dir)))


def approx_domain_heavy_hitters(spark, data_dir, share: float = 0.01):
    return C.domain_heavy_hitters(batch_contacts(_t(spark, data_dir)), share)


def author_address_match(spark, data_dir):
    addresses = PE.article_addresses(batch_contacts(_t(spark, data_dir)))
    return PE.match_authors(addresses, _authors(spark, data_dir)).drop("position")


def _stored_contacts(spark, t: Tables) -> DataFrame:
    """The batch contacts, written once for reports that read them more than once."""
    from mailtrail.plans.jobs import materialize

    return materialize(batch_contacts(t).select("entry_id", "key", "email"), "contacts")


def contact_directory(spark, data_dir):
    t = _t(spark, data_dir)
    return PE.contact_directory(_stored_contacts(spark, t), t.doi_list, _authors(spark, data_dir))


def outdated_addresses(spark, data_dir):
    t = _t(spark, data_dir)
    return PE.outdated_addresses(batch_contacts(t), t.doi_list, _authors(spark, data_dir))


def complete_contacts(spark, data_dir):
    from mailtrail.plans.jobs import run_complete_contacts
    from mailtrail.session import scratch_path

    return run_complete_contacts(_t(spark, data_dir), scratch_path(spark, "complete-contacts"))


def contact_sheet(spark, data_dir):
    """Writes the key sheet with one contact per line as a headed CSV and returns it as read back."""
    from mailtrail.plans.jobs import write_sheet
    from mailtrail.session import scratch_path

    sheet = PE.contact_sheet(_t(spark, data_dir).doi_list, complete_contacts(spark, data_dir), _authors(spark, data_dir))
    return write_sheet(sheet, scratch_path(spark, "contact-sheet"))


def delivery_changes(spark, data_dir, cut: str = "2026-03-01 00:00:00"):
    """Contacts that were added or removed since the delivery at ``cut`` (an instant in UTC)."""
    from mailtrail.plans.jobs import tables_until

    t = _t(spark, data_dir)
    return PE.delivery_changes(batch_contacts(tables_until(t, cut)), batch_contacts(t))


# --- jobs ------------------------------------------------------------------------------------

def host_interleave(spark, data_dir, seed: int = 42):
    from mailtrail.plans.jobs import host_interleave as run

    return run(_t(spark, data_dir), seed)


def shuffle_host_spread(spark, data_dir, seed: int = 42):
    """Neighbours sharing a host in the sheet, seeded and interleaved orders of the usable items."""
    from mailtrail.plans.jobs import shuffle_host_spread as run

    return run(_t(spark, data_dir), seed)


def sequential_capped_run(spark, data_dir, n: int = 20, environment: str = "residential"):
    """Runs the sequential job (one table written below the checkpoint folder) and returns its rows in order."""
    from mailtrail.plans.jobs import run_sequential_capped
    from mailtrail.session import scratch_path

    return run_sequential_capped(_t(spark, data_dir), scratch_path(spark, "sequential-run"), n, environment)


def shuffled_capped_run(spark, data_dir, n: int = 50, seed: int = 42):
    from mailtrail.plans.jobs import run_shuffled_capped
    from mailtrail.session import scratch_path

    return run_shuffled_capped(
        spark, _t(spark, data_dir), scratch_path(spark, "shuffled-sheet"), scratch_path(spark, "shuffled-outcomes"), n, seed
    )


def resolved_cap_run(spark, data_dir, n: int = 50):
    from mailtrail.plans.jobs import resolved_cap_run as run

    return run(_t(spark, data_dir), n)


def key_sheet_validation_job(spark, data_dir):
    from mailtrail.plans.jobs import validate_key_sheet
    from mailtrail.session import scratch_path

    return validate_key_sheet(_t(spark, data_dir).doi_list, scratch_path(spark, "key-checks"), scratch_path(spark, "key-quarantine"))


def metadata_snapshot_ingest(spark, data_dir):
    from mailtrail.plans.jobs import ingest_metadata_snapshot
    from mailtrail.session import scratch_path

    return ingest_metadata_snapshot(
        _t(spark, data_dir).oa_metadata, scratch_path(spark, "metadata-snapshot"), scratch_path(spark, "metadata-quarantine")
    )


def write_contacts_parquet(spark, data_dir):
    from mailtrail.plans.jobs import write_contacts
    from mailtrail.session import scratch_path

    return write_contacts(batch_contacts(_t(spark, data_dir)), scratch_path(spark, "contacts"))


def contact_extraction_job(spark, data_dir):
    """The batch job end to end: writes contacts, outcomes and masked contacts; returns the contacts read back."""
    from mailtrail.plans.jobs import run_batch
    from mailtrail.session import scratch_path

    r = run_batch(
        spark, _t(spark, data_dir), scratch_path(spark, "contacts"), scratch_path(spark, "outcomes"), scratch_path(spark, "masked")
    )
    return r.contacts


def incremental_contacts_merge(spark, data_dir):
    from mailtrail.plans.incremental import incremental_contacts_merge as run

    return run(spark, data_dir)


def coauthor_components(spark, data_dir):
    from mailtrail.operators.graph import coauthor_components as run

    return run(batch_contacts(_t(spark, data_dir)))


def fetch_success_model(spark, data_dir):
    from mailtrail.operators.fetch_model import fetch_success_model as run

    t = _t(spark, data_dir)
    return run(t.fetch_log, t.oa_metadata)


def fetch_model_evaluation(spark, data_dir):
    from mailtrail.operators.fetch_model import evaluate, first_attempts

    t = _t(spark, data_dir)
    return evaluate(first_attempts(t.fetch_log, t.oa_metadata))
