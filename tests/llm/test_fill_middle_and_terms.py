"""Fill-in-the-middle texts and source comparison against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mailtrail.llm import queries
from mailtrail.llm.fill_middle import fill_in_middle, restore
from mailtrail.llm.source_terms import source_divergence
from tests.conftest import scale_dir


def filled_by_hand(doc_id, text):
    """(units, form, prefix length, middle length, output)"""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filled_middles_on_whole_table(spark, scale):
    rows = spark.read.parquet(f"{scale_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: r for r in queries.filled_middles(spark, scale_dir(scale)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        *want, output = filled_by_hand(doc_id, text)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text or "")]
        assert list(got[doc_id])[1:] == [*want, *digests]
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_filled_middles_odd_rows(spark):
    texts = [None, "", "a", "ab", "é", "abé", "éab", "日本語", "a😀b", "@[`{z", "AZaz", "x<P", "<S>", "<", "\0\n", "ab" * 50000, "é" * 50000, "ab cd, ef!"]
    rows = [(i, t, "old") for i in range(40) for t in texts] + [(None, "null id", None), (3, "twice", "k"), (3, "twice", "k")]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string").coalesce(3)
    got = fill_in_middle(df).withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    key = lambda r: str(r)
    want = sorted([(i, *filled_by_hand(i, t), t or "") for i, t, _ in rows], key=key)
    assert sorted([(r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) for r in got], key=key) == want
    assert fill_in_middle(df.limit(0)).count() == 0


def divergence_by_hand(docs, least, top=50):
    docs = [tuple(x or "" for x in d) for d in docs]
    found = [(lang, source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))) for lang, source, text in docs]
    in_docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in found:
        in_docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang in in_docs:
        kept = sorted(t for t, n in in_docs[lang].items() if n >= least)
        sources = sorted(s for x, s in counts if x == lang)
        own = {s: [counts[lang, s][t] for t in kept] for s in sources}

        def shares(values, kept=kept):
            return [1 + 1_000_000_000 * (n + 5) // (sum(values) + 5 * len(kept)) for n in values]

        p = {s: shares(v) for s, v in own.items()}
        q = shares([sum(x) for x in zip(*own.values(), strict=True)])
        for s in sources:
            pairs = sorted((-sum(abs(a - b) for a, b in zip(p[s], p[o], strict=True)), o.encode(), o) for o in sources if o != s)
            terms = sorted((b - a, t.encode(), t) for a, b, n, t in zip(p[s], q, own[s], kept, strict=True) if n and a > b)[:top]
            out += [(lang, s, part, item, -v, i) for part, rows in (("pair", pairs), ("term", terms)) for i, (v, _, item) in enumerate(rows, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_diverging_sources_on_whole_table(spark, scale):
    docs = spark.read.parquet(f"{scale_dir(scale)}/documents.parquet").select("lang", "source", "text").collect()
    got = sorted(map(tuple, queries.diverging_sources(spark, scale_dir(scale)).collect()))
    assert got == divergence_by_hand(docs, 30)
    assert {r[2] for r in got} == {"pair", "term"}


def test_diverging_sources_odd_rows(spark):
    long = "q" * 3000
    docs = [("en", "a", f"The the Éa éa {long} x1y"), ("en", "b", f"THE dog [{long}] éa"), ("en", None, None), (None, "a", "the"), (None, None, "the a"), ("", "b", ""), ("de", "z", "alone"), ("de", "y", "")]
    df = spark.createDataFrame([(*d, 1) for d in docs + docs[:1]], "lang string, source string, text string, prefix int")
    for least in (1, 3):
        assert sorted(map(tuple, source_divergence(df, least, 3).collect())) == divergence_by_hand(docs + docs[:1], least, 3)
    assert source_divergence(df.limit(0)).count() == 0
