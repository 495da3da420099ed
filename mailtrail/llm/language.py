"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three neighbouring letters are bound into one
vector by multiplying the first letter's vector rotated by two places, the second's rotated by one,
and the third's; word boundaries count as one more letter. The sum of a text's bound vectors is its
profile, and the sum over all training texts of a language is that language's prototype. A text
gets the language whose prototype has the largest cosine with its profile.

Training is one pass over all labelled texts: tasks send one partial prototype per language.
Prototypes (languages x ``DIMENSIONS`` numbers) are the only thing brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.llm.text_batches import pieces, with_columns
from mailtrail.session import ship_package_to_workers

ship_package_to_workers()

DIMENSIONS = 1024
SEED = 20260105
UNKNOWN = "und"
#: Different letter triples whose vectors are held at once (64 MB).
TRIPLES = 1 << 14


def _letter(code: int):
    import numpy as np

    return np.random.default_rng([SEED, int(code)]).integers(0, 2, DIMENSIONS).astype("i1") * 2 - 1


def _profiles(texts: list[str], letters: dict):
    """One profile per text (float32), and whether each text has a letter."""
    import numpy as np
    import pandas as pd

    joined = "\n".join(["", *(t.lower().replace("\n", " ") for t in texts), ""])
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "u4")
    line = np.cumsum(code == 10) - 1
    kinds = np.flatnonzero(np.bincount(code))
    is_letter = np.zeros(int(kinds[-1]) + 1, "i8")
    alphabet = [0, *(int(c) for c in kinds if chr(c).isalpha())]
    is_letter[alphabet[1:]] = np.arange(1, len(alphabet))
    symbol = is_letter[code]
    keep = np.r_[True, (symbol[1:] > 0) | (symbol[:-1] > 0) | (line[1:] != line[:-1])]
    symbol, line = symbol[keep], line[keep]
    bound = (symbol[:-2] * len(alphabet) + symbol[1:-1]) * len(alphabet) + symbol[2:]
    of = np.where(symbol[1:-1] > 0, line[1:-1], -1)
    bound, of = bound[of >= 0], of[of >= 0]
    number, seen = pd.factorize(bound)
    for c in alphabet:
        if c not in letters:
            letters[c] = _letter(c)
    table = np.stack([letters[c] for c in alphabet])
    first, second, third = seen // len(alphabet) ** 2, seen // len(alphabet) % len(alphabet), seen % len(alphabet)
    out = np.zeros((len(texts), DIMENSIONS), "f4")
    ends = np.searchsorted(of, np.arange(len(texts) + 1))
    # Triples are numbered in the order in which they come up, so most of a text's lie in few blocks.
    for block in range(0, len(seen), TRIPLES):
        part = slice(block, block + TRIPLES)
        vectors = (np.roll(table, 2, 1)[first[part]] * np.roll(table, 1, 1)[second[part]] * table[third[part]]).astype("f4")
        inside = np.flatnonzero((number >= block) & (number < block + TRIPLES)) if len(seen) > TRIPLES else np.arange(len(number))
        text, triple = of[inside], number[inside] - block
        cuts = np.searchsorted(text, np.arange(0, len(texts) + 64, 64))
        for at, (a, b) in zip(range(0, len(texts), 64), zip(cuts, cuts[1:], strict=False), strict=False):
            to = min(at + 64, len(texts))
            counts = np.bincount((text[a:b] - at) * len(vectors) + triple[a:b], minlength=(to - at) * len(vectors))
            out[at:to] += counts.reshape(to - at, len(vectors)).astype("f4") @ vectors
    return out, np.diff(ends) > 0


def _sum_profiles(batches):
    import numpy as np
    import pyarrow as pa

    letters, total = {}, {}
    for batch in batches:
        for piece in pieces(batch):
            profiles, _ = _profiles(piece["text"].to_pylist(), letters)
            langs = np.array(piece["lang"].to_pylist(), object)
            for lang in set(langs):
                total[lang] = total.get(lang, 0) + profiles[langs == lang].sum(axis=0, dtype="f8")
    if total:
        yield pa.RecordBatch.from_pydict({"lang": list(total), "profile": [v.tolist() for v in total.values()]})


def learn_languages(labelled: DataFrame) -> dict[str, list[float]]:
    """The prototype of each language, from ``labelled`` (text, lang). Rows with a null in either are left out."""
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    parts = rows.mapInArrow(_sum_profiles, "lang string, profile array<double>")
    sums = parts.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    whole = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("values"))
    return {r["lang"]: r["values"] for r in whole.select("lang", F.col("values.value").alias("values")).collect()}


def _predict(prototypes: dict[str, list[float]]):
    def task(batches):
        import numpy as np
        import pyarrow as pa

        names = sorted(prototypes)
        sides = np.array([prototypes[n] for n in names], "f8").reshape(len(names), DIMENSIONS)
        sides /= np.maximum(np.linalg.norm(sides, axis=1, keepdims=True), 1e-9)
        letters = {}
        for batch in batches:
            for piece in pieces(batch):
                profiles, lettered = _profiles([t or "" for t in piece["text"].to_pylist()], letters)
                near = profiles @ sides.T / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
                if names:
                    best, score = near.argmax(axis=1), np.clip(near.max(axis=1), 0, 1)
                else:
                    lettered[:] = False
                lang = [names[best[i]] if ok else UNKNOWN for i, ok in enumerate(lettered)]
                score = np.where(lettered, score, 0.0) if names else np.zeros(len(lang))
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64())], [*piece.schema.names, "lang_pred", "score"])

    return task


def identify_language(docs: DataFrame, prototypes: dict[str, list[float]]) -> DataFrame:
    """``docs`` with lang_pred and score (cosine, 0 to 1) after its own columns.

    Only the column text is looked at. Texts that are null or hold no letter get ``und`` with
    score 0, and so do all texts when nothing was learned. Equal cosines go to the first language
    in code-point order. Columns named lang_pred or score are replaced.
    """
    rows = docs.drop("lang_pred", "score")
    return rows.mapInArrow(_predict(prototypes), with_columns(rows.schema, "lang_pred string, score double"))
