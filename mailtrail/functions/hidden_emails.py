"""Addresses that the plain pattern misses: written out ('jo [at] mail dot org') or broken after the '@'.

As its users write them, the two patterns are, with ``SEP`` for a dot or a written one::

    SEP      (?:\\.|[ \\t]+dot[ \\t]+|[ \\t]*[\\[(]dot[\\])][ \\t]*)
    written  ([a-zA-Z0-9._%+-]+)[ \\t]*[\\[(]at[\\])][ \\t]*([a-zA-Z0-9-]+(?:SEP[a-zA-Z0-9-]+)*SEP[a-zA-Z]{2,})
    broken   ([a-zA-Z0-9._%+-]+)@[ \\t]*\\r?\\n[ \\t]*([a-zA-Z0-9.-]+\\.[a-zA-Z]{2,})

with 'at' and 'dot' in any case. The forms below find the same matches without giving characters back:

* a match starts where a run of local-part characters starts or where the last match ended, since what
  must follow such a run cannot stand inside it;
* the domain of a written address ends at the last label that starts with two letters. So it is read as
  steps that each end in such a label, with any other labels before it, and no step is ever undone.
  A repeated group that could be undone would also need one stack frame per label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL = "[a-zA-Z0-9._%+-]"
_START = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++"
_AT = r"[ \t]*+[\[(][aA][tT][\])][ \t]*+"
_WRITTEN_DOT = r"[ \t]++[dD][oO][tT][ \t]++|[ \t]*+[\[(][dD][oO][tT][\])][ \t]*+"
_SEP = rf"(?:\.|{_WRITTEN_DOT})"
_OTHER_LABELS = rf"(?:{_SEP}(?![a-zA-Z]{{2}})[a-zA-Z0-9-]++)*+"
_LAST_LETTERS = rf"{_SEP}[a-zA-Z]{{2,}}+"

WRITTEN = rf"{_START}{_AT}[a-zA-Z0-9-]++{_OTHER_LABELS}{_LAST_LETTERS}(?:[a-zA-Z0-9-]*+{_OTHER_LABELS}{_LAST_LETTERS})*+"
BROKEN = rf"{_START}@[ \t]*+\r?\n[ \t]*+[a-zA-Z0-9.-]+\.[a-zA-Z]{{2,}}"

_NONE = "cast(array() as array<string>)"


def written_matches(text: Column) -> Column:
    """Every match of the written form, as it stands in ``text``; only texts with a written 'at' are searched."""
    found = F.regexp_extract_all(text, F.lit(WRITTEN), 0)
    return F.when(text.rlike(r"[\[(][aA][tT][\])]"), found).otherwise(F.expr(_NONE))


def broken_matches(text: Column) -> Column:
    """Every match of the broken form, as it stands in ``text``."""
    found = F.regexp_extract_all(text, F.lit(BROKEN), 0)
    return F.when(text.rlike(r"@[ \t]*+\r?\n"), found).otherwise(F.expr(_NONE))


def written_email(match: Column) -> Column:
    """The address that a written match stands for; letter case stays."""
    return F.regexp_replace(F.regexp_replace(match, rf"^({_LOCAL}++){_AT}", "$1@"), _WRITTEN_DOT, ".")


def broken_email(match: Column) -> Column:
    """The address that a broken match stands for."""
    return F.regexp_replace(match, r"@[ \t]*+\r?\n[ \t]*+", "@")


def hidden_emails(text: Column) -> Column:
    """array<struct<form, match_no, email>>: the addresses of both forms, numbered from 1 within each form."""

    def listed(form: str, matches: Column, email) -> Column:
        return F.transform(
            matches, lambda m, i: F.struct(F.lit(form).alias("form"), (i + 1).cast("int").alias("match_no"), email(m).alias("email"))
        )

    t = F.coalesce(text, F.lit(""))
    return F.concat(listed("written", written_matches(t), written_email), listed("broken", broken_matches(t), broken_email))



#: Each form's pattern, its matches in a text, and the address that a match stands for.
WRITTEN_FORM = (WRITTEN, written_matches, written_email)
BROKEN_FORM = (BROKEN, broken_matches, broken_email)
