"""Names and local parts as plain letters, and the forms in which people write their names in addresses."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What ends a word of a name: white space or a hyphen.
_WORD_END = r"[\p{IsWhite_Space}\x{1c}-\x{1f}-]+"

# How closely a name form fits a local part.
FULL_NAME, INITIAL_AND_NAME, ONE_NAME = 3, 2, 1


@lru_cache(maxsize=1)
def _accented() -> tuple[str, str]:
    """Every letter whose canonical decomposition starts with a letter A-Z or a-z, and those letters in lower case.

    What follows in such a decomposition are marks, which folding drops anyway.
    """
    found = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0x80, 0x3000)}
    plain = {c: base.lower() for c, base in found.items() if base.isascii() and base.isalpha()}
    return "".join(plain), "".join(plain.values())


def fold(text: Column) -> Column:
    """``text`` decomposed canonically, in lower case, with only the letters a-z kept."""
    return F.regexp_replace(F.lower(F.translate(text, *_accented())), "[^a-z]+", "")


def name_words(name: Column) -> Column:
    """Folded words of a name, and all of them joined: distinct, none empty; no name gives an empty array."""
    words = F.filter(F.transform(F.split(F.coalesce(name, F.lit("")), _WORD_END), fold), lambda w: w != "")
    return F.array_distinct(F.filter(F.array_append(words, F.array_join(words, "")), lambda w: w != ""))


def name_forms(given: Column, family: Column) -> Column:
    """array<struct<form, fit>>: the local parts that a person of this name may use, each fit at most once per form.

    FULL_NAME: a given and a family name in either order; INITIAL_AND_NAME: the first letter of a given
    name before or after a family name; ONE_NAME: one of them alone. A given name of one letter is an
    initial and makes only the second kind. Both arguments are ``name_words`` columns.
    """

    def forms(values: Column, fit: int) -> Column:
        return F.transform(values, lambda v: F.struct(v.alias("form"), F.lit(fit).alias("fit")))

    def pairs(firsts: Column) -> Column:
        return F.flatten(F.transform(firsts, lambda g: F.flatten(F.transform(family, lambda f: F.array(F.concat(g, f), F.concat(f, g))))))

    long_given = F.filter(given, lambda g: F.length(g) > 1)
    initials = F.array_distinct(F.transform(given, lambda g: F.substring(g, 1, 1)))
    every = F.concat(
        forms(pairs(long_given), FULL_NAME), forms(pairs(initials), INITIAL_AND_NAME), forms(F.concat(long_given, family), ONE_NAME)
    )
    return F.array_distinct(every)
