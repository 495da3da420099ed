"""Reports that plain SQL cannot state, checked against exact or brute-force versions.

The approximate reports are held to their error bounds against exact counts computed in DuckDB.
The page branch is rebuilt in plain Python (routing and captures from SQL, panels parsed row by
row), and the reports built on it are compared with that.
"""

from __future__ import annotations

import pytest

from mailtrail.functions.html import select_texts
from mailtrail.plans import report_sql as Q
from mailtrail.plans import reports as R
from tests.conftest import duck, scale_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return scale_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def _contacts(con):
    return con.execute(Q.CONTACT_EXTRACTION_BATCH_SQL).fetchall()


def test_distinct_address_estimates_are_within_bounds(spark, folder, con):
    rows = _contacts(con)
    exact: dict = {}
    for _, _, email, *_ in rows:
        a = email.lower()
        exact.setdefault(a.rsplit("@", 1)[1], set()).add(a)
        exact.setdefault(None, set()).add(a)
    got = {r.domain: r.estimate for r in R.approx_distinct_addresses(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, s in exact.items():
        n = len(s)
        tol = 0.05 * n if n >= 100 else 5
        assert abs(got[d] - n) <= tol, (d, got[d], n)


@pytest.mark.parametrize("share", [0.01, 0.05])
def test_heavy_hitter_domains_are_within_bounds(spark, folder, con, share):
    rows = _contacts(con)
    total = len(rows)
    counts: dict = {}
    for _, _, email, *_ in rows:
        d = email.rsplit("@", 1)[1].lower()
        counts[d] = counts.get(d, 0) + 1
    got = {r.domain: r.rows_estimate for r in R.approx_domain_heavy_hitters(spark, folder, share).collect()}
    for d, c in counts.items():
        if c >= share * total:
            assert d in got
        if c < share / 2 * total:
            assert d not in got
    for d, est in got.items():
        assert abs(est - counts[d]) <= share / 2 * total


def test_page_length_quantiles_have_small_rank_error(spark, folder, con):
    lengths = sorted(
        n for (n,) in con.execute(
            "SELECT length(coalesce(text, '')) FROM (SELECT DISTINCT fetch_id, page_no, text FROM pdf_pages)"
        ).fetchall()
    )
    total = len(lengths)
    got = {r.q: r.length for r in R.approx_page_length_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        below = sum(1 for n in lengths if n < v)
        at_most = sum(1 for n in lengths if n <= v)
        target = q * total
        assert below <= target + 0.001 * total + 1 and at_most >= target - 0.001 * total - 1, (q, v)


def _page_branch(con, environment="residential"):
    """entry_id, key, capture_id, contact_no, email, origin of the page branch, built row by row."""
    routed = con.execute(Q.ROUTE_ITEMS_SQL.replace("page_residential", "page_" + environment)).fetchall()
    lines = [(e, k) for e, k, b in routed if b == "page_" + environment]
    captures = {}
    for cid, doi, env, at, html in con.execute(
        "SELECT capture_id, doi, environment, captured_at, html FROM landing_pages"
    ).fetchall():
        if env != environment:
            continue
        best = captures.get(doi)
        if best is None or (at, cid) > (best[0], best[1]):
            captures[doi] = (at, cid, html)
    origin = {"institutional": "elsevier institucional", "residential": "elsevier residencial"}[environment]
    out = []
    for entry_id, key in lines:
        if key not in captures:
            continue
        _, cid, html = captures[key]
        texts = select_texts(html, "e-address", "anchor-text") if html is not None else []
        for i, t in enumerate(texts, start=1):
            out.append((entry_id, key, cid, i, t, origin))
    return out


@pytest.mark.parametrize("environment", ["residential", "institutional"])
def test_landing_page_contacts_equal_row_by_row_version(spark, folder, con, environment):
    got = sorted(tuple(r) for r in R.landing_page_contacts(spark, folder, environment).collect())
    assert got == sorted(_page_branch(con, environment))


def test_union_keeps_both_branches_as_a_bag(spark, folder, con):
    docs = [(email, origin, e, k) for e, k, email, origin, *_ in _contacts(con)]
    pages = [(email, origin, e, k) for e, k, _, _, email, origin in _page_branch(con)]
    got = sorted(tuple(r) for r in R.union_origins(spark, folder).collect())
    assert len(got) == len(docs) + len(pages)
    assert got == sorted(docs + pages)


def test_sequential_run_rows_and_order(spark, folder, con):
    n = 20
    first = {e: o for e, o, _ in con.execute(Q.FIRST_N_KEYS_SQL).fetchall()}
    # Document rows: deciding fetches of pdf lines, and of pdf lines failed only by a page, before
    # the first failed page.
    docs = con.execute(
        Q._ITEMS
        + """
SELECT io.entry_id, CASE WHEN io.used_retry THEN 'pdf fallback' ELSE 'pdf normal' END, em.email, em.page_no, em.match_no
FROM io JOIN em ON em.fetch_id = io.deciding_fetch_id
WHERE (io.status IN ('pdf_ok', 'pdf_retry_ok') OR (io.status = 'processing_failed' AND io.word = 'pdf'
       AND io.first_failed_page IS NOT NULL))
  AND (io.first_failed_page IS NULL OR em.page_no < io.first_failed_page)"""
    ).fetchall()
    want = [(e, f"{first[e]}° doi", email, origin, p, m) for e, origin, email, p, m in docs if e in first]
    want += [
        (e, f"{first[e]}° doi", email, origin, None, no) for e, _, _, no, email, origin in _page_branch(con) if e in first
    ]
    rows = R.sequential_capped_run(spark, folder, n).collect()
    got = [tuple(r) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    order = [(first[r.entry_id], r.page_no is not None, r.page_no or 0, r.match_no) for r in rows]
    assert order == sorted(order)


def test_shuffle_host_spread_equals_a_row_by_row_count(spark, folder):
    """Every order rebuilt in plain Python from the items and hosts, then its neighbours counted."""
    import hashlib

    rows = [(r.entry_id, r.host, r.key) for r in R.host_interleave(spark, folder).join(R.usable_items(spark, folder), "entry_id").collect()]
    h = {e: hashlib.md5(f"42|{k}".encode()).hexdigest() for e, _, k in rows}
    host = {e: hs for e, hs, _ in rows}
    rnd: dict = {}
    by_host: dict = {}
    for e in sorted(h, key=lambda e: (h[e], e)):
        by_host.setdefault(host[e], 0)
        by_host[host[e]] += 1
        rnd[e] = by_host[host[e]]
    orders = {
        "sheet": sorted(h),
        "seeded": sorted(h, key=lambda e: (h[e], e)),
        "interleave": sorted(h, key=lambda e: (rnd[e], h[e], e)),
    }
    counts = {}
    for hs in host.values():
        if hs is not None:
            counts[hs] = counts.get(hs, 0) + 1
    n = len(h)
    got = {r.order: r for r in R.shuffle_host_spread(spark, folder).collect()}
    assert set(got) == set(orders)
    for name, seq in orders.items():
        same = sum(1 for a, b in zip(seq, seq[1:]) if host[a] is not None and host[a] == host[b])
        r = got[name]
        assert (r.items, r.pairs, r.same_host_pairs) == (n, max(n - 1, 0), same)
        assert r.random_share == pytest.approx(sum(c * (c - 1) for c in counts.values()) / (n * (n - 1)))
        assert r.fewest_same_host_pairs == max(0, 2 * max(counts.values(), default=0) - n - 1)


def test_host_download_times_against_exact_counts_and_ranks(spark, folder, con):
    """Counts are exact; each quantile is a real download time whose rank brackets the quantile."""
    host = {r.fetch_id: r.host for r in R.url_parts(spark, folder).collect()}
    times: dict = {}
    fetches: dict = {}
    for fid, start, done in con.execute(
        "SELECT DISTINCT fetch_id, epoch_us(started_at), epoch_us(downloaded_at) FROM fetch_log"
    ).fetchall():
        h = host[fid]
        fetches[h] = fetches.get(h, 0) + 1
        if start is not None and done is not None:
            times.setdefault(h, []).append((done - start) / 1e6)
    got = {r.host: r for r in R.host_download_times(spark, folder).collect()}
    assert set(got) == set(fetches)
    for h, r in got.items():
        xs = sorted(times.get(h, []))
        assert (r.fetches, r.downloaded) == (fetches[h], len(xs))
        assert (r.over_20s, r.over_30s) == (sum(x > 20 for x in xs), sum(x > 30 for x in xs))
        for p, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            if not xs:
                assert v is None
                continue
            assert any(abs(v - x) < 1e-6 for x in xs)
            assert sum(x < v - 1e-9 for x in xs) <= p * len(xs) <= sum(x <= v + 1e-9 for x in xs)


def test_quarantine_holds_exactly_the_unparsable_latest_answers(spark, folder, con):
    """Latest found answers whose body is not a JSON object, with their bodies, and nothing else."""
    from mailtrail.operators.metadata import metadata_snapshot
    from mailtrail.sources import Tables

    _, quarantine = metadata_snapshot(Tables.read(spark, folder).oa_metadata)
    got = sorted(tuple(r) for r in quarantine.collect())
    want = sorted(
        con.execute(
            """SELECT lookup_id, doi, body FROM (
                 SELECT *, row_number() OVER (PARTITION BY doi ORDER BY looked_up_at DESC, lookup_id DESC) AS rn
                 FROM oa_metadata)
               WHERE rn = 1 AND http_status = 200
                 AND NOT (coalesce(json_valid(body), false)
                          AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body END) = 'OBJECT')"""
        ).fetchall()
    )
    assert got == want
