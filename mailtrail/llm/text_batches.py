"""Arrow batches of texts, worked on in pieces of bounded size."""

from __future__ import annotations

from pyspark.sql.types import StructType

#: Bytes of text in one piece, unless a single text is longer.
PIECE = 1 << 21


def with_columns(schema: StructType, more: str) -> StructType:
    """``schema`` with the columns of the DDL string ``more`` after its own."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def pieces(batch, column: str = "text"):
    """Runs of the batch's rows that hold about PIECE bytes of text each."""
    import numpy as np
    import pyarrow.compute as pc

    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype("i8")) // PIECE
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(size)]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a]
