"""Mixing, language identification, encoding, near copies and vectors: exact versions, round trips, held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailtrail.llm import near_copies, near_vectors, queries
from mailtrail.llm.bpe import Codec, decode, encode, read_vocabulary
from mailtrail.llm.language import identify_language, learn_languages
from mailtrail.llm.mixing import BLOCK_WORDS, _permuted, mix_sources, mixed_texts, words_taken
from mailtrail.llm.near_copies import near_copy_classes
from mailtrail.llm.near_vectors import near_duplicate_vectors
from mailtrail.llm.neighbours import nearest_neighbours
from tests.conftest import scale_dir

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def documents(spark, scale="sf0.01"):
    return spark.read.parquet(f"{scale_dir(scale)}/documents.parquet")


def targets_by_hand(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in fixed]
        share = (total - sum(fixed.values())) / sum(weight[s] for s in rest)
        over = [s for s in rest if share * weight[s] > 3 * sizes[s]]
        if not over:
            return fixed | {s: share * weight[s] for s in rest}
        fixed |= {s: 3 * sizes[s] for s in over}


def check_mixture(rows, text):
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r["size"] == len(re.findall("[^\x20\x09-\x0d]+", text[r.doc_id] or ""))
        assert 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    want = targets_by_hand(sizes)
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    for s, t in want.items():
        assert abs(taken[s] - t) <= 4 * BLOCK_WORDS, (s, taken[s], t)


def test_mixture_meets_targets_and_repeats(spark):
    docs = documents(spark)
    rows = queries.source_mixture(spark, scale_dir()).collect()
    check_mixture(rows, {r.doc_id: r.text for r in docs.collect()})
    again = words_taken(*mix_sources(docs.repartition(5, "text"))).select("doc_id", "taken").collect()
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in again}


def test_mixture_of_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, " one\ttwo ", None), (4, "w " * 5000, "b"), (5, "é\u00a0x y", "é"), (6, "z " * 300, "Z"), (7, "v " * 40000, "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("x"))
    check_mixture(words_taken(*mix_sources(df)).collect(), {r[0]: r[1] for r in rows})
    assert words_taken(*mix_sources(df.limit(0))).count() == 0


def test_permutation_holds_each_place_once():
    for n in (1, 2, 5, 64, 1000):
        assert sorted(_permuted(np.arange(n), n, 3)) == list(range(n))


def test_mixed_texts_hold_the_taken_words(spark):
    docs = documents(spark, "sf0.001")
    taken = {r.doc_id: r.taken for r in words_taken(*mix_sources(docs)).collect()}
    mixed = mixed_texts(docs)
    assert mixed.columns == docs.columns
    text = {r.doc_id: r.text for r in docs.collect()}
    got = Counter()
    for r in mixed.collect():
        assert r.text in text[r.doc_id] and r.n_chars == len(r.text)
        got[r.doc_id] += len(re.findall("[^\x20\x09-\x0d]+", r.text))
    assert {i: n for i, n in taken.items() if n} == dict(got)


def test_languages_of_held_out_documents(spark):
    docs = documents(spark)
    lang = {r.doc_id: r.lang for r in docs.collect()}
    rows = queries.document_languages(spark, scale_dir()).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(lang) and len(held) > 200
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    learned = learn_languages(documents(spark).where("lang is not null"))
    rows = [(1, None), (2, ""), (3, "12 34 !?"), (4, "日本語"), (5, "the " * 100000), (6, "\n\n")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("old"))
    got = {r.doc_id: r for r in identify_language(df, learned).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 6)] == ["und"] * 4
    assert got[5].lang_pred == "en" and got[4].lang_pred in learned
    assert {r.lang_pred for r in identify_language(df, {}).collect()} == {"und"}
    assert learn_languages(df.select("text", F.lit(None).cast("string").alias("lang"))) == {}


def library():
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(VOCABULARY)
    t.no_padding()
    t.no_truncation()
    return t


def test_encoding_equals_the_library(spark):
    rng, alphabet = random.Random(5), [chr(c) for c in (*range(32, 127), *range(0xC0, 0x180), 0x3A3, 0x3C3, 0x301, 0x4E2D, 0x1F600, 0xA0, 0x1C, 0x2028, 0x130)]
    texts = ["", "a", "don't WE'LL ''s", "<|endoftext|>x<|startoftext|> <|endoftext|", "<|EndOfText|> <|ENDOFTEXT|>", "ΣΑΣ Σ.", "a" * 3000, "\x00 \x85", "aaabaaab" * 50]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 50))) for _ in range(1500)]
    texts += ["".join(rng.choices("abeinrst' ", k=rng.randint(1, 80))) for _ in range(1500)]
    tok, codec = library(), Codec(read_vocabulary(VOCABULARY))
    want = [e.ids for e in tok.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in codec.encode(pa.array(texts)).to_pylist()] == want
    packed = pa.array([np.array(i, "<u4").tobytes() for i in want])
    assert codec.decode(packed).to_pylist() == [tok.decode(i, skip_special_tokens=False) for i in want]


def test_round_trip_digests(spark):
    tok = library()
    text = {r.doc_id: r.text or "" for r in documents(spark).collect()}
    rows = queries.bpe_round_trip(spark, scale_dir(), VOCABULARY).collect()
    assert len(rows) == len(text)
    for r in rows:
        ids = tok.encode(text[r.doc_id], add_special_tokens=False).ids
        decoded = tok.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_encoding_odd_rows(spark):
    content = read_vocabulary(VOCABULARY)
    df = spark.createDataFrame([(None, "x"), ("", "y"), (" \n", None)], "text string, ids string")
    assert [r.ids for r in encode(df, content).collect()] == [b"", b"", b""]
    assert {r.decoded for r in decode(encode(df, content), content).collect()} == {""}
    assert encode(df.limit(0), content).count() == 0


def words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n)]


def test_near_copies_are_grouped_and_others_are_not(spark):
    rng = random.Random(3)
    rows, want, at = [], {}, 0
    for size in (1, 2, 3, 700):
        for _ in range(3 if size < 10 else 1):
            base, first = words(rng, 400), at
            for k in range(size):
                own = list(base)
                if k % 3:
                    own[rng.randrange(400)] = f"changed{k}"
                rows.append((at, (" ".join(own)).upper() if k % 2 else ", ".join(own)))
                want[at] = first
                at += 1
    passage = words(rng, 200)
    for _ in range(40):  # a long passage that unrelated documents share does not make them copies
        rows.append((at, " ".join(words(rng, 150) + passage + words(rng, 150))))
        want[at] = at
        at += 1
    odd = [None, None, "", "", "?!", "two words", "Two  words!", "only three words"]
    for i, t in enumerate(odd):
        rows.append((at + i, t))
        want[at + i] = at + 5 if t == "Two  words!" else at + i
    df = spark.createDataFrame([*rows, (None, "x")], "doc_id long, text string").withColumn("label", F.lit("x"))
    got = {r.doc_id: r for r in near_copy_classes(df).collect()}
    assert {i: r.class_id for i, r in got.items() if i is not None} == want
    assert all(r.kept == (r.class_id == i) for i, r in got.items())
    assert near_copy_classes(df.limit(0)).count() == 0


def test_documents_around_one_template_are_compared_in_bounded_tasks(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = words(rng, 1500)
    template = rng.choices(vocabulary, k=100)
    texts = [rng.choices(vocabulary, k=100) + template for _ in range(6000)]
    for k in range(0, 400, 2):  # some of them have a near copy
        texts[5999 - k] = [*texts[k][:50], f"changed{k}", *texts[k][51:]]
    compared, verify = [], near_copies._verify

    def counted(parts, *rest):
        compared.append(parts.groupBy("part").count().agg(F.max("count"), F.sum("count")).first())
        return verify(parts, *rest)

    monkeypatch.setattr(near_copies, "_verify", counted)
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_copy_classes(df).collect()}
    assert got == {i: 5999 - i if i >= 5600 and i % 2 else i for i in range(6000)}
    assert compared[0][1] > 2 * near_copies.CROWD
    assert (compared[1][1] or 0) < 100


def test_documents_that_differ_in_label_meet_in_bounded_parts(spark):
    rows = [(0, i, i if i % 3 else 0) for i in range(1500)]
    parts = defaultdict(list)
    for r in near_copies._meetings(spark.createDataFrame(rows, "hub long, doc_id long, label long")).collect():
        parts[r.part].append(r.doc_id)
    met = np.zeros((1500, 1500), bool)
    for own in parts.values():
        assert len(own) < 3 * near_copies.CROWD
        met[np.ix_(own, own)] = True
    label = np.array([r[2] for r in rows])
    assert met[label[:, None] != label[None, :]].all()


def unit(v):
    return v / np.linalg.norm(v, axis=-1, keepdims=True)


def vector_rows():
    rng = np.random.default_rng(1)
    centre = rng.standard_normal((5, 32))
    crowd = np.repeat(centre, [1, 2, 5, 40, 1300], axis=0) + 0.06 * rng.standard_normal((1348, 32))
    values = np.concatenate([crowd, rng.standard_normal((700, 32)) * 3, np.repeat(centre[:1] * 2, 60, axis=0)]).astype("f4")
    return values[rng.permutation(len(values))]


def test_vector_links_equal_brute_force(spark):
    values = vector_rows()
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    n = len(rows)
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0, 1.0], [2.0, 2.0]]
    df = spark.createDataFrame(rows + [(n + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>").withColumn("rep", F.lit(1))
    got = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
    near = unit(values.astype("f8")) @ unit(values.astype("f8")).T >= 0.9
    links = near.sum(axis=1) - 1
    assert sum(got[i].n_links for i in range(n)) >= 0.998 * links.sum()
    assert all(got[i].n_links <= links[i] for i in range(n))
    label = np.arange(n)
    while (new := np.where(near, label[None, :], n).min(axis=1)).tolist() != label.tolist():
        label = new
    assert np.mean([got[i].component_id == label[i] for i in range(n)]) > 0.99
    assert [got[n + i].n_links for i in range(8)] == [0] * 6 + [1, 1]
    assert got[n + 7].component_id == n + 6 and not got[n + 7].kept and got[n].kept
    assert near_duplicate_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [1000, 1_000_000, 100_000_000])
def test_near_vectors_meet_in_cells_of_every_size(rows):
    count, each = near_vectors._grid(rows)
    a, b = unit(np.random.default_rng(2).standard_normal((2, 3000, 48)))
    b = 0.9 * a + np.sqrt(1 - 0.81) * unit(b - (a * b).sum(axis=1, keepdims=True) * a)
    pivots = near_vectors._directions(48, count)[1]
    x, y = near_vectors._best_cells(a, pivots, each), near_vectors._best_cells(b, pivots, each)
    assert np.mean([len(np.intersect1d(i, j)) > 0 for i, j in zip(x, y, strict=True)]) >= 0.993
    assert rows * each / count**2 < 1.05 * near_vectors.BLOCK


def test_finer_cells_find_the_same_links(spark, monkeypatch):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vector_rows())], "vec_id long, embedding array<float>")
    coarse = near_duplicate_vectors(df).agg(F.sum("n_links")).first()[0]
    monkeypatch.setattr(near_vectors, "SMALL", 100)
    fine = near_duplicate_vectors(df).agg(F.sum("n_links")).first()[0]
    assert fine == pytest.approx(coarse, rel=0.002)


def test_neighbours_recall(spark):
    values = vector_rows().astype("f8")
    values[7] *= 1000
    rows = [(i, v.astype("f4").tolist()) for i, v in enumerate(values)] + [(5000, None), (5020, [0.0] * 32), (5040, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest_neighbours(df).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    exact = values.astype("f4").astype("f8")
    hits = 0
    assert sorted(got) == list(range(0, len(values), 20))
    for q, found in got.items():
        scores = exact @ exact[q]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:20]
        hits += len({i for _, i in best} & {i for i, _ in found})
        assert len(found) == 20 and all(s == pytest.approx(scores[i]) for i, s in found)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
    assert hits / len(got) / 20 >= 0.95


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<double>")
    got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest_neighbours(df).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 3, 1.0), (0, 3, 2, 0.5)]
    assert nearest_neighbours(df.limit(0)).count() == 0


def test_mixed_texts_hold_the_words_that_were_drawn(spark):
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(n)) + " ", s, i) for i, (n, s) in enumerate([(3, "a"), (70000, "a"), (5, "b"), (40000, "b"), (900, None), (0, "a")])]
    df = spark.createDataFrame([*rows, (None, "no id here", "c", 7), (9, None, "a", 8)], "doc_id long, text string, source string, run long")
    documents, drawn = mix_sources(df)
    taken = {r.doc_id: r.taken for r in words_taken(documents, drawn).collect()}
    got = Counter()
    for r in mixed_texts(df).collect():
        words = r.text.split()
        assert r.doc_id is None or all(w.startswith(f"w{r.doc_id}_") for w in words)
        assert [int(w.split("_")[1]) for w in words] == list(range(int(words[0].split("_")[1]), int(words[0].split("_")[1]) + len(words))) if r.doc_id is not None else True
        got[r.doc_id] += len(words)
    assert got == Counter({k: n for k, n in taken.items() if n})


def test_many_different_letters_give_the_same_profile_in_blocks(monkeypatch):
    from mailtrail.llm import language

    monkeypatch.setattr(language, "TRIPLES", 700)
    rng = random.Random(3)
    texts = ["".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(n)) for n in (3000, 1, 2000)] + ["the cat", ""]
    whole, _ = language._profiles(texts, {})
    for i, text in enumerate(texts):
        letters = [language._letter(ord(c) if c.isalpha() else 0).astype(int) for c in f" {text} "]
        want = sum((np.roll(a, 2) * np.roll(b, 1) * c for a, b, c, m in zip(letters, letters[1:], letters[2:], text, strict=False) if m.isalpha()), np.zeros(language.DIMENSIONS))
        assert np.array_equal(whole[i], want)
