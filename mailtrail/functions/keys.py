"""Key normalisation and key shape checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: every Unicode White_Space character plus the four
# information separators U+001C..U+001F that Python's str.strip() also removes.
_OUTER_SPACE = r"^[\p{IsWhite_Space}\x{1c}-\x{1f}]+|[\p{IsWhite_Space}\x{1c}-\x{1f}]+$"

# A DOI: '10.', four or more digits, '/', then one or more characters none of which is white space.
DOI_SHAPE = r"^10\.[0-9]{4,}/[^\p{IsWhite_Space}\x{1c}-\x{1f}]+$"


def normalize_key(doi: Column) -> Column:
    """Strip outer white space and lower-case; null when the input is null or nothing is left.

    Inner characters are kept: no syntax check and no prefix stripping, so junk stays a key.
    """
    trimmed = F.regexp_replace(doi, _OUTER_SPACE, "")
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(F.lower(trimmed))


def looks_like_doi(key: Column) -> Column:
    """True when a normalised key has the shape of a DOI."""
    return key.rlike(DOI_SHAPE)


def hex_md5_order(seed: Column | str | int, *parts: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text ``seed|part1|part2...``: a stable pseudo-random sort key.

    It depends only on the values, never on partitioning or the run, and DuckDB's md5() gives the
    same text, so orders built on it can be checked in SQL.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.md5(F.concat_ws("|", seed_col, *parts))
