"""Where texts hold personal data: patterns for the usual forms, and a tagger for what they miss.

Patterns find e-mail and IP addresses, card and phone numbers. They take the longest run of fitting characters,
so a card number beside another number is lost on them, and so are numbers without a country code, written-out
addresses, and names. Those are found by a linear-chain conditional random field. It sees only the shapes
of neighbouring words (digits by their number, letters by their case, marks as they are), whether
blanks part them, and the few words that often stand around such data in its labelled examples.

The chain runs over the surroundings of every digit, '@' and word that introduces a name; no other word can
begin a value. The chains of a batch of texts are laid end to end and cut into overlapping windows of
equal length, so Viterbi's algorithm takes each step for all windows at once.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.llm.personal_examples import KINDS, labelled_texts
from mailtrail.llm.text_batches import pieces, with_columns
from mailtrail.session import ship_package_to_workers

ship_package_to_workers()

#: The patterns of base spans. E-mail addresses start at the '@' here; the local part is then looked for before it.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
#: What a chain is built around: digits, '@', a written one, and words before a name.
INTRODUCES = r"\b(?:Mrs?|Ms|Dr|Dear|[Nn]ame|Herrn?|Frau|heiße|appelle|llamo)\b"
ANCHOR = re.compile(r"[0-9]+|@|[\[(]at[\])]|" + INTRODUCES)
INTRODUCED = re.compile(INTRODUCES + r"[\s.:]*(?:is)?\s*\Z")
#: Characters that a chain reaches before and after an anchor, and then on to the next blank.
BEFORE, AFTER = 60, 80
WINDOW, MARGIN = 256, 32
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~€"
SYMBOLS = 2 * (28 + len(MARKS) + 1)
#: A word of the examples is known as such if it stands in so many of them outside marked values.
COMMON = 12
LABELS = 1 + 2 * len(KINDS)


def passes_luhn(digits: str) -> bool:
    return sum(n if i % 2 == 0 else sum(divmod(2 * n, 10)) for i, n in enumerate(map(int, reversed(digits)))) % 10 == 0


def _is_ip(parts: str) -> bool:
    return all(len(p) < 4 and int(p or 0) < 256 for p in (p.lstrip("0") for p in parts.split(".")))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every value that the patterns find; matches that fail their test are dropped."""
    found, last = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            last = m.end()
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if _is_ip(m[0])]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15] if "+" in text else []
    return found


def _shape(token: str) -> int:
    if "0" <= token[0] <= "9":
        return min(len(token), 20)
    if token.isalpha():
        case = 0 if token.islower() else 1 if token[1:].islower() else 2 if token.isupper() else 3
        return 21 + (4 if len(token) == 1 and case else case)
    return 28 + MARKS.find(token) if token in MARKS else 28 + len(MARKS)


def _surroundings(text: str) -> list[tuple[int, int]]:
    """The stretches of ``text`` around its anchors, from blank to blank."""
    out, end = [], 0
    for m in ANCHOR.finditer(text):
        if m.end() + AFTER // 2 < end:
            continue
        start = max(end, text.rfind(" ", end, max(end, m.start() - BEFORE)) + 1)
        stop = text.find(" ", m.end() + AFTER)
        stop = len(text) if stop < 0 else stop
        if out and start <= end:
            out[-1] = (out[-1][0], stop)
        else:
            out.append((start, stop))
        end = stop
    return out


@dataclass
class Tagger:
    """A trained field: one row of weights per feature, one weight per pair of neighbouring labels."""

    words: dict[str, int]
    weights: object
    steps: object


def _features(shapes, words, known: int):
    """One row per token: the numbers of its features."""
    import numpy as np

    def at(values, n):
        return np.roll(values, -n)

    columns, first = [], 0
    for n in (-2, -1, 0, 1, 2):
        columns.append(first + at(shapes, n))
        first += SYMBOLS
    for n in (-1, 0):
        columns.append(first + at(shapes, n) * SYMBOLS + at(shapes, n + 1))
        first += SYMBOLS * SYMBOLS
    for n in (-3, -2, -1, 0):
        columns.append(first + at(words, n))
        first += known
    return np.stack(columns, 1), first


def _read(text: str, words: dict[str, int], start: int = 0, stop: int | None = None):
    """(start, end, shape, word) of each token; shapes differ by whether a blank stands before."""
    out, last = [], -1
    for m in TOKEN.finditer(text, start, len(text) if stop is None else stop):
        a, b = m.span()
        out.append((a, b, 2 * _shape(m[0]) + (a == last), words.get(m[0].lower(), 0)))
        last = b
    return out


def _steps_allowed():
    """Which label may follow which: a value's inner label follows only its first or inner one."""
    import numpy as np

    allowed = np.ones((LABELS, LABELS))
    for inner in range(2, LABELS, 2):
        allowed[:, inner] = 0
        allowed[[inner - 1, inner], inner] = 1
    return allowed


def train(rows: list[tuple[str, list[tuple[int, int, int]]]], rounds: int = 240, batch: int = 100) -> Tagger:
    """Fit a tagger to labelled texts, a small table that fits in memory: (text, values as (start, kind, end)).

    Each round takes one gradient step on the likelihood of the next ``batch`` texts, by the forward-backward
    algorithm. Nothing is drawn at random.
    """
    import numpy as np

    seen: dict[str, int] = {}
    for text, marks in rows:
        for w in {m[0].lower() for m in TOKEN.finditer(text) if m[0].isalpha() and not any(a <= m.start() < b for a, _, b in marks)}:
            seen[w] = seen.get(w, 0) + 1
    words = {w: i for i, w in enumerate((w for w in sorted(seen) if seen[w] >= COMMON), 1)}
    read = [_read(text, words) for text, _ in rows]
    length = max(map(len, read)) + 3
    shapes, word, truth = (np.zeros((len(rows), length), "i8") for _ in range(3))
    for i, (tokens, (_, marks)) in enumerate(zip(read, rows, strict=True)):
        for t, (a, _, shape, w) in enumerate(tokens):
            shapes[i, t], word[i, t] = shape, w
            truth[i, t] = next((1 + 2 * kind + (a > start) for start, kind, end in marks if start <= a < end), 0)
    index, size = _features(shapes.ravel(), word.ravel(), len(words) + 1)
    allowed = _steps_allowed()
    used, index = np.unique(index, return_inverse=True)
    every = index.reshape(len(rows), length, -1)
    params = [np.zeros((len(used), LABELS)), np.zeros((LABELS, LABELS))]
    mean, spread = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for n in range(1, rounds + 1):
        chosen = np.arange(n * batch, (n + 1) * batch) % len(rows)
        hot, index = np.eye(LABELS)[truth[chosen]], every[chosen].reshape(batch * length, -1)
        seen_steps = np.einsum("nti,ntj->ij", hot[:, :-1], hot[:, 1:])
        score = params[0][index].sum(1).reshape(batch, length, LABELS)
        own = np.exp(score - score.max(2, keepdims=True))
        step = np.exp(params[1]) * allowed
        ahead, back = np.empty_like(own), np.ones_like(own)
        ahead[:, 0] = own[:, 0] * (np.arange(LABELS) % 2 + (np.arange(LABELS) == 0))
        ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
        scale = np.ones((batch, length, 1))
        for t in range(1, length):
            ahead[:, t] = ahead[:, t - 1] @ step * own[:, t]
            scale[:, t] = ahead[:, t].sum(1, keepdims=True)
            ahead[:, t] /= scale[:, t]
        for t in range(length - 2, -1, -1):
            back[:, t] = (own[:, t + 1] * back[:, t + 1]) @ step.T / scale[:, t + 1]
        expected = ahead * back
        pairs = step * np.einsum("nti,ntj->ij", ahead[:, :-1], own[:, 1:] * back[:, 1:] / scale[:, 1:])
        off = (hot - expected).reshape(-1, LABELS)
        slope = np.stack([np.bincount(index.ravel(), np.repeat(off[:, k], index.shape[1]), len(used)) for k in range(LABELS)], 1)
        for i, g in enumerate((slope - 0.01 * params[0], seen_steps - pairs - 0.01 * params[1])):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            spread[i] = 0.99 * spread[i] + 0.01 * g * g
            params[i] += 0.1 * (mean[i] / (1 - 0.9**n)) / (np.sqrt(spread[i] / (1 - 0.99**n)) + 1e-6)
    weights = np.zeros((size, LABELS), "f4")
    weights[used] = params[0]
    return Tagger(words, weights, np.where(allowed > 0, params[1], -1e9).astype("f4"))


def _best_labels(tagger: Tagger, shapes, words):
    """The most likely label of every token of one long chain, by Viterbi in overlapping windows."""
    import numpy as np

    index, _ = _features(shapes, words, len(tagger.words) + 1)
    score = np.zeros((len(shapes), LABELS), "f4")
    for column in index.T:
        score += tagger.weights[column]
    inner = WINDOW - 2 * MARGIN
    n = -(-len(shapes) // inner)
    padded = np.zeros((n * inner + 2 * MARGIN, LABELS), "f4")
    padded[MARGIN : MARGIN + len(score)] = score
    window = padded[np.arange(n)[:, None] * inner + np.arange(WINDOW)]
    best = window[:, 0]
    came = np.empty((WINDOW, n, LABELS), "i1")
    for t in range(1, WINDOW):
        through = best[:, :, None] + tagger.steps
        came[t] = through.argmax(1)
        best = through.max(1) + window[:, t]
    labels = np.empty((n, WINDOW), "i8")
    labels[:, -1] = best.argmax(1)
    for t in range(WINDOW - 1, 0, -1):
        labels[:, t - 1] = came[t, np.arange(n), labels[:, t]]
    return labels[:, MARGIN:-MARGIN].ravel()[: len(shapes)]


def _plausible(kind: int, value: str, before: str) -> bool:
    """What a tagged value must hold, and a name have before it, to count."""
    digits = re.sub("[^0-9]", "", value)
    if kind == 0:
        return re.search(r"\w\s*(?:@|[\[(]at[\])])\s*\w.*\.\w", value) is not None
    if kind == 1:
        return IP.fullmatch(value) is not None and _is_ip(value)
    if kind == 2:
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == 3:
        return 7 <= len(digits) <= 15
    return value[0].isupper() and sum(c.isalpha() for c in value) > 1 and INTRODUCED.search(before) is not None


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of every value that the tagger finds in each text."""
    import numpy as np

    out = [[] for _ in texts]
    gap = (0, 0, 0, 0)
    chain, of = [], []
    for i, text in enumerate(texts):
        for start, stop in _surroundings(text):
            tokens = _read(text, tagger.words, start, stop)
            chain += [*tokens, gap, gap, gap]
            of += [i] * (len(tokens) + 3)
    if not chain:
        return out
    place = np.array(chain, "i8")
    labels = _best_labels(tagger, place[:, 2], place[:, 3])
    labels[place[:, 1] == 0] = 0
    for at in np.flatnonzero(labels % 2 == 1).tolist():
        to = at + 1
        while to < len(labels) and labels[to] == labels[at] + 1:
            to += 1
        i, kind, start, end = of[at], int(labels[at]) // 2, chain[at][0], chain[to - 1][1]
        if _plausible(kind, texts[i][start:end], texts[i][max(0, start - 20) : start]):
            out[i].append((start, kind, end))
    return out


def all_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
    """(start, kind, end, 1 if tagged else 0) of what the patterns find, and the tagger where they find nothing.

    In order of start, then kind.
    """
    out = []
    for text, tagged in zip(texts, tagged_spans(tagger, texts), strict=True):
        base = sorted(pattern_spans(text))
        ends = list(accumulate((b for _, _, b in base), max))
        free = []
        for start, kind, end in tagged:
            before = bisect_left(base, (end,))  # patterns' values that start before this one ends
            if not before or ends[before - 1] <= start:
                free.append((start, kind, end, 1))
        out.append(sorted([(*s, 0) for s in base] + free))
    return out


def _find(tagger: Tagger):
    def task(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for part in pieces(batch):
                found = all_spans(tagger, [t or "" for t in part["text"].to_pylist()])
                flat = np.array([s for own in found for s in own], "i4").reshape(-1, 4)
                columns = [*(pa.array(flat[:, i]) for i in range(3)), pa.array(flat[:, 3] == 1)]
                values = pa.StructArray.from_arrays(columns, ["start", "kind", "end", "tagged"])
                spans = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), values)
                yield pa.RecordBatch.from_arrays([*part.columns, spans], [*part.schema.names, "spans"])

    return task


def personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with ``spans`` after its own columns: array of (start, kind, end, tagged), by start, then kind.

    Positions count code points of the column text, the end is exclusive; kind is an index into KINDS; tagged
    tells the tagger's finds from the patterns'. A null or empty text has none. Without ``tagger``, one is trained on made-up examples. A column spans is replaced.
    """
    rows = docs.drop("spans")
    schema = with_columns(rows.schema, "spans array<struct<start: int, kind: int, end: int, tagged: boolean>>")
    return rows.mapInArrow(_find(tagger or train(labelled_texts())), schema)


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
