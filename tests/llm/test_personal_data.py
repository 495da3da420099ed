"""Personal data: patterns against their plain forms, and the tagger on texts it was not trained on."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from mailtrail.llm import queries
from mailtrail.llm.personal_data import KINDS, all_spans, passes_luhn, personal_data, tagged_spans, train
from mailtrail.llm.personal_examples import labelled_texts
from tests.conftest import scale_dir

#: The patterns as they are usually written, and the test that a match must pass.
PLAIN = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[ -]", "", m)) <= 19 and passes_luhn(re.sub("[ -]", "", m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
)


def base_by_hand(text):
    return sorted((m.start(), kind, m.end()) for kind, (p, ok) in enumerate(PLAIN) for m in re.finditer(p, text or "") if ok(m[0]))


@pytest.fixture(scope="module")
def tagger():
    return train(labelled_texts())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_patterns_on_whole_table(spark, scale):
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{scale_dir(scale)}/documents.parquet").collect()}
    rows = queries.found_personal_data(spark, scale_dir(scale)).collect()
    assert len(rows) == len(text)
    for r in rows:
        want = base_by_hand(text[r.doc_id])
        written = [f"{KINDS[k]}:{a}:{b}" for a, k, b in want]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert list(r)[1:5] == [sum(k == n for _, k, _ in want) for n in range(4)]
        assert set(written) <= set(r.spans.split(","))


#: Made-up texts; no number or address belongs to anyone.
ODD_TEXTS = [
    None, "", "@a.b x@@c.d e@f.g.h@i.j 😀k@l.m", "1.2.3.4.5.6.7.8 999.1.1.1.2 01.002.3.0255", "4465758382889437 4465758382889437", "+1 (521) 555-2373 4465758382889437",
    "+1+2 345 678 9012-3", "1" * 100000, "a" * 100000 + "@b.org", "1-" * 50000 + "x", "1.2." * 30000, "é" * 50000 + " tel. 521-555-2373", "12 " * 50000,
]


def test_odd_texts(spark, tagger):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, spans int")
    got = {r.doc_id: r.spans for r in personal_data(df, tagger).collect()}
    for i, text in enumerate(ODD_TEXTS):
        if len(text or "") < 1000:
            assert [tuple(s)[:3] for s in got[i] if not s.tagged] == base_by_hand(text)
    # Values that stand side by side are lost on the patterns.
    assert [tuple(s)[:3] for s in got[4]] == [(0, 2, 16), (17, 2, 33)]
    assert [KINDS[s.kind] for s in got[5]] == ["phone", "card"]
    assert [tuple(s) for s in got[11]] == [(50006, 3, 50018, True)]
    assert personal_data(df.limit(0), tagger).count() == 0


def test_tagger_on_unseen_texts(tagger):
    rows = labelled_texts(1000, seed=99)
    found = tagged_spans(tagger, [t for t, _ in rows])
    for kind in range(len(KINDS)):
        want = {(i, *s) for i, (_, own) in enumerate(rows) for s in own if s[1] == kind}
        got = {(i, *s) for i, own in enumerate(found) for s in own if s[1] == kind}
        assert len(want & got) > 0.88 * len(want), KINDS[kind]
        assert len(want & got) > 0.94 * len(got), KINDS[kind]


def test_clean_documents_stay_clean(spark, tagger):
    texts = [r.text for r in spark.read.parquet(f"{scale_dir()}/documents.parquet").where(~F.col("text").rlike("@|[0-9]{8}|[+][0-9]|[0-9][.][0-9]+[.]")).collect()]
    assert len(texts) > 500 and not any(all_spans(tagger, texts))
