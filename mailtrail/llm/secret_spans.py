"""Where texts hold secrets: named assignments, access keys, long hexadecimal strings, and strings of
high entropy.

For the last, candidates are long runs of token characters. A window slides over each candidate, and
Shannon's entropy of the characters in it is kept up to date from the counts of the character that
leaves and the one that enters. The threshold depends on the candidate's character class: 99 % of
random strings of that class reach it, even when they are no longer than the window. Whole words reach it
too, so names and paths made of them need a digit and more entropy. An allow-list suppresses
well-known harmless strings; it does not touch the other kinds.

Everything runs in built-in functions on the text's own row: there is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]+"
#: Runs are taken whole, so asking for 16 characters finds the same ones as dropping shorter runs.
HEX = "[0-9a-f]{16,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: A name before a candidate's value, which has a character class of its own.
NAME = "^[A-Za-z_-]+=(?=.{20})"
#: Words in any usual case, joined by separators, and numbers of up to four digits that end a part. Inside
#: a part, one small letter after a capital is a word only if it is a common one, as in sortByName.
SHORT = "A[nst]|B[ey]|Do|Go|I[dfnst]|M[ey]|No|O[fnr]|To|Up|We"
WORDS = rf"^(?=.*[A-Za-z]{{3}})(?:[A-Z]?[a-z]{{2,}}+|{SHORT}|[A-Z]|(?<![A-Za-z0-9])[a-z]|[+/_=-]++|[0-9]{{1,4}}+(?![A-Za-z0-9]))++$"
#: Character classes, the first that fits counts, and the bits per character that a window must reach.
CLASSES = (
    ("^[0-9]+$", 2.5),
    ("^[0-9A-Fa-f-]+$", 2.9),
    (WORDS, 3.9),
    ("^(?:[0-9a-z+/_=-]+|[0-9A-Z+/_=-]+)$", 3.4),
    ("^[0-9A-Za-z+/_=-]+$", 3.64),
)
#: UUIDs, names and paths that end in a short number, and values that say that they are examples.
ALLOWED = r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$|^[a-z/_-]*[0-9]{0,4}$|(?i:example|placeholder|changeme|xxxx)"
KINDS = ("assign", "access", "hex", "entropy")


def _bits(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """The largest entropy, in bits per character, of any ``window`` neighbouring characters (shorter: 0)."""

    def count(part, of):
        return F.length(part) - F.length(F.replace(part, of, F.lit("")))

    def slide(state, enters):
        full = F.length(state["inside"]) == window
        leaves = F.substring(state["inside"], 1, 1)
        held = count(state["inside"], leaves)
        rest = F.when(full, F.substring(state["inside"], 2, window)).otherwise(state["inside"])
        more = count(rest, enters)
        total = state["total"] - F.when(full, _bits(held) - _bits(held - 1)).otherwise(F.lit(0.0)) + _bits(more + 1) - _bits(more)
        inside = F.concat(rest, enters)
        bits = F.when(F.length(inside) == window, F.log2(F.lit(window)) - total / window).otherwise(F.lit(0.0))
        return F.struct(inside.alias("inside"), total.alias("total"), F.greatest(state["peak"], bits).alias("peak"))

    start = F.struct(F.lit("").alias("inside"), F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"))
    return F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), start, slide, lambda s: s["peak"])


def _is_random(found: Column) -> Column:
    value = F.regexp_replace(found, NAME, "")
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    return (found.rlike("[0-9]") | ~found.rlike(WORDS)) & ~found.rlike(ALLOWED) & (peak_entropy(value) >= least)


_TESTS = {
    "assign": (ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 12),
    "access": (ACCESS, lambda m: F.length(m) >= 18),
    "hex": (HEX, lambda m: F.lit(True)),
    "entropy": (CANDIDATE, _is_random),
}


def _spans(text: str, kind: str) -> Column:
    """Spans of one kind in order of start: matches lie between the pieces that a split by them leaves."""
    pattern, passes = _TESTS[kind]
    found = f"_{kind}"
    gaps = F.split(text, pattern)

    def add(state, m, gap):
        start = state["at"] + F.length(gap)
        end = start + F.length(m)
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(passes(m), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int>>)")
    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("m"), g.alias("g")))
    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda s, x: add(s, x["m"], x["g"]), lambda s: s["spans"])
    return F.when(F.size(found) > 0, walked).otherwise(none)


def secret_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans`` after its own columns: array of (start, kind, end), by start, then kind.

    Positions count code points of the column text, the end is exclusive; kind is an index into KINDS.
    Matches of one kind never overlap; those of different kinds may. A null text has none.
    """
    rows = docs.drop("spans").withColumn("_whole", F.coalesce("text", F.lit("")))
    rows = rows.withColumns({f"_{k}": F.regexp_extract_all("_whole", F.lit(p), F.lit(0)) for k, (p, _) in _TESTS.items()})
    every = F.array_sort(F.concat(*[_spans("_whole", k) for k in KINDS]))
    return rows.withColumn("spans", every).select(*docs.drop("spans").columns, "spans")


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
