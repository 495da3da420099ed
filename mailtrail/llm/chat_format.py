"""Conversations as one training text each, with the parts that count for the loss.

``TEMPLATE`` declares, per role, the marks around a turn's text and whether the text counts; any other
role is written out between marks of its own. ``ORDER`` declares a finite-state machine: which role
may follow which. Turns run through it one by one, and the first one out of order is reported.

Texts may hold the marks themselves. A mark in a text is kept from being read as one by a backslash
after its first character; a text that already has backslashes there gets one more, so taking
one away gives back exactly what was written.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    """The marks before and after a turn's text, and whether the text counts for the loss."""

    before: str
    after: str
    loss: bool


TEMPLATE = {
    "system": Turn("<<SYS>>", "<</SYS>>", False),
    "user": Turn("[INST]", "[/INST]", False),
    "assistant": Turn("<s>", "</s>", True),
}
#: Marks of a turn whose role is not in the template: before the role, between role and text, after.
OTHER = ("[ROLE]", "[TEXT]", "[/ROLE]")
#: Roles that may follow a role; the empty name stands for the start.
ORDER = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


def _marks(template) -> tuple[str, str]:
    """Patterns for what follows the first character of any mark, and for that character."""
    marks = [m for t in template.values() for m in t[:2]] + list(OTHER)
    return "(?=" + "|".join(re.escape(m[1:]) for m in marks) + ")", "([" + "".join({re.escape(m[0]) for m in sorted(marks)}) + "])"


def escaped(text: Column, template=TEMPLATE) -> Column:
    rest, first = _marks(template)
    return F.regexp_replace(text, first + r"(\\*)" + rest, r"$1\\$2")


def unescaped(text: Column, template=TEMPLATE) -> Column:
    rest, first = _marks(template)
    return F.regexp_replace(text, first + r"\\(\\*)" + rest, "$1$2")


def _segments(turn: Column, template) -> Column:
    """The turn as segments of text with a loss flag each."""

    def segment(text, loss=False):
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    text = escaped(turn["text"], template)
    before, between, after = map(F.lit, OTHER)
    out = F.array(segment(F.concat(before, escaped(turn["role"], template), between)), segment(text), segment(after))
    for role, marks in template.items():
        out = F.when(turn["role"] == role, F.array(segment(F.lit(marks.before)), segment(text, marks.loss), segment(F.lit(marks.after)))).otherwise(out)
    return out


def _first_out_of_order(turns: Column, order) -> Column:
    """Index of the first turn that the machine does not allow, or null."""
    allowed = F.array(*[F.lit(f"{a}>{b}") for a, follow in order.items() for b in follow])

    def step(state, turn):
        fits = F.array_contains(allowed, F.concat(state["role"], F.lit(">"), turn["role"]))
        wrong = F.when(state["wrong"].isNull() & ~fits, state["at"]).otherwise(state["wrong"])
        return F.struct((state["at"] + 1).alias("at"), turn["role"].alias("role"), wrong.alias("wrong"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("role"), F.lit(None).cast("int").alias("wrong"))
    return F.aggregate(turns, start, step, lambda s: s["wrong"])


def format_conversations(rows: DataFrame, template=TEMPLATE, order=ORDER) -> DataFrame:
    """conv_id, formatted, loss_spans, out_of_order: one row per conversation of ``rows`` (conv_id, turn, role, text).

    Turns are ordered by turn, equal ones by role and text; null roles and texts are empty.
    ``loss_spans`` are (start, length) in code points of ``formatted``. Conversations out of order are
    formatted too, with the index of the first turn that does not fit. Rows without conv_id form one
    conversation. Other columns are dropped. A conversation must fit into one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", "turns", F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"))

    def add(state, s):
        span = F.struct(state["at"].alias("start"), F.length(s["text"]).alias("length"))
        spans = F.when(s["loss"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + F.length(s["text"])).alias("at"), spans.alias("spans"))

    none = F.expr("cast(array() as array<struct<start: int, length: int>>)")
    spans = F.aggregate("segments", F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return whole.select("conv_id", F.array_join("segments.text", "").alias("formatted"), spans.alias("loss_spans"), _first_out_of_order(F.col("turns"), order).alias("out_of_order"))


def read_turns(formatted: str, template=TEMPLATE) -> Column:
    """The turns of a formatted text: array of (role, text), as they were before formatting."""
    kinds = [(*map(re.escape, t[:2]), role) for role, t in template.items()]
    other = [re.escape(m) for m in OTHER]
    every = "|".join([f"{a}.*?{b}" for a, b, _ in kinds] + [f"{other[0]}.*?{other[2]}"])

    def read(part):
        role = F.regexp_extract(part, f"(?s)^{other[0]}(.*?){other[1]}", 1)
        text = F.regexp_extract(part, f"(?s)^{other[0]}.*?{other[1]}(.*){other[2]}$", 1)
        for a, b, name in kinds:
            role = F.when(part.rlike(f"^{a}"), F.lit(name)).otherwise(role)
            text = F.when(part.rlike(f"^{a}"), F.regexp_extract(part, f"(?s)^{a}(.*){b}$", 1)).otherwise(text)
        return F.struct(unescaped(role, template).alias("role"), unescaped(text, template).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(f"(?s){every}"), F.lit(0)), read)


def loss_text(formatted: str, loss_spans: str, template=TEMPLATE) -> Column:
    """All text that counts for the loss, as it was before formatting, joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]), template)), "")
