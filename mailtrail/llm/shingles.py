"""Hashed words and five-word shingles of whole batches of texts, computed on their bytes.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; everything else
separates them. Pass texts in lower case to ignore case.
"""

from __future__ import annotations

WORDS = 5
#: Odd multipliers: the first spreads hashes, the others mark a word's place in a shingle.
SPREAD = 0x9E3779B97F4A7C15
PLACES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)


def mix(x):
    """Spread 64-bit integers so that every bit depends on all others."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB
    return x ^ (x >> 31)


def word_hashes(column):
    """(hash of each word, index of its text) over an Arrow string column."""
    import numpy as np

    texts = [(t or "").encode() for t in column.to_pylist()]
    data = np.frombuffer(b" ".join([*texts, b""]), "u1")
    ends = np.cumsum([len(t) + 1 for t in texts])
    letter = np.zeros(256, bool)
    letter[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    inside = np.concatenate([[False], letter[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, "u8"), np.zeros(0, "i8")
    # A word's hash is a difference of running sums over all bytes, divided by the power at its start.
    n = len(data)
    sums = np.cumsum((data.astype("u8") + 1) * np.cumprod(np.full(n, SPREAD, "u8")))
    at_start = np.cumprod(np.full(n, pow(SPREAD, -1, 1 << 64), "u8"))[starts]
    values = (sums[stops - 1] - np.where(starts > 0, sums[starts - 1], np.uint64(0))) * at_start
    return mix(values), np.searchsorted(ends, starts, side="right")


def shingles(words, of, weight):
    """(hash, index of text, weight) of the distinct shingles, ordered by text; repeats add their weight.

    A shingle weighs the mean ``weight`` of its words. A text of fewer than five words is one shingle.
    """
    import numpy as np

    n = len(words)
    if not n:
        return np.zeros(0, "u8"), np.zeros(0, "i8"), np.zeros(0)
    first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    count = np.diff(np.r_[first, n])
    left = np.repeat(first + count, count) - np.arange(n)
    takes = (left >= WORDS) | (np.repeat(count, count) == left)
    at, size = np.flatnonzero(takes), np.minimum(left[takes], WORDS)
    value, total = np.zeros(len(at), "u8"), np.zeros(len(at))
    for k, multiplier in enumerate(PLACES):
        has = size > k
        value[has] += words[at[has] + k] * np.uint64(multiplier)
        total[has] += weight[at[has] + k]
    value, text, total = mix(value), of[at], total / size
    order = np.lexsort((value, text))
    value, text, total = value[order], text[order], total[order]
    new = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (text[1:] != text[:-1])])
    return value[new], text[new], np.add.reduceat(total, new)
