"""Shared steps for array columns of embeddings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(embedding: str) -> Column:
    """True when a vector has a direction: not null or empty, only finite components, not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def copy_key(embedding: str) -> Column:
    """128 bits that equal vectors share, so exact copies can be gathered without moving them whole."""
    return F.struct(F.xxhash64(embedding).alias("a"), F.xxhash64(F.lit("copy"), F.reverse(embedding)).alias("b"))


def matrix(column, dtype="f8"):
    """An Arrow list column whose rows have one length, as a two-dimensional numpy array."""
    import numpy as np

    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return np.ascontiguousarray(flat.reshape(len(column), -1))
