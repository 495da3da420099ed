"""Near-duplicate vectors: all links between vectors whose cosine reaches a threshold.

Every vector is turned by one random rotation and kept as one sign bit per coordinate, with a
correction factor: the inner product of the unit vector and its own sign code. For a code ``b`` with
factor ``f`` and any unit vector ``q``, ``<b, q> / f`` estimates the cosine without bias over the
random rotation. Its error is at most ``sqrt(1 - f^2) / f * sqrt(1 - cos^2)``, so a pair can reach
the threshold only when its estimate plus that bound does. Only such pairs are computed exactly;
the bound always holds, so codes alone never lose a link.

Vectors meet in cells instead of in all pairs: each vector joins its best cells, by its inner
products with two sets of random directions, a cell for each pair of directions. The number of
cells grows with the table, so that a cell of a table without crowds holds about ``BLOCK`` vectors on average
at any size. Cells are uneven, so the pairs compared grow with about the power 1.35 of the table,
not with its square. Each vector then joins a few more
cells (``_grid``), so that two vectors at cosine 0.9 share one with probability 0.998 at every size,
closer ones more surely; this does not depend on the data. A pair is counted in the smallest cell
that it shares. Cells of more than ``BLOCK``
vectors are dealt into blocks, and every pair of blocks is one task, so a crowded cell costs time
but no task grows with it. Exact copies are gathered first and count through one of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.llm.spread import join_spread
from mailtrail.llm.stored import stored
from mailtrail.llm.vector_columns import copy_key, matrix, usable
from mailtrail.operators.graph import connected_components
from mailtrail.session import ship_package_to_workers

ship_package_to_workers()

#: Directions in each set and cells of each vector for tables of up to ``SMALL`` rows.
PIVOTS = 64
CELLS_EACH = 16
SMALL = 262144
BLOCK = 1024
SEED = 20260105


def _grid(rows: int) -> tuple[int, int]:
    """Directions in each set and cells of each vector for a table of ``rows`` vectors.

    With d times as many directions, a vector needs the cube root of d times as many cells for near
    vectors to meet as surely as before. The exponents follow from that and from cells of one size.
    """
    growth = max(1.0, rows / SMALL)
    return round(PIVOTS * growth**0.6), math.ceil(CELLS_EACH * growth**0.2)


def _directions(dim: int, count: int = PIVOTS):
    """The rotation and the two sets of ``count`` directions for vectors of ``dim`` components."""
    import numpy as np

    rng = np.random.default_rng([SEED, dim])
    rotation, _ = np.linalg.qr(rng.standard_normal((dim, dim)))
    pivots = rng.standard_normal((2, count, dim))
    return rotation, pivots / np.linalg.norm(pivots, axis=2, keepdims=True)


def _unit(vectors):
    import numpy as np

    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _best_cells(unit, pivots, each):
    """For each vector, its ``each`` best cells in ascending order."""
    import numpy as np

    count, near = pivots.shape[1], each // 2  # the best sums lie among the best half as many of either set
    out = np.empty((len(unit), each), "i4")
    step = max(1, (1 << 21) // (count + near * near))
    for at in range(0, len(unit), step):
        some = unit[at : at + step]
        first, second = some @ pivots[0].T, some @ pivots[1].T
        i, j = np.argpartition(-first, near - 1, axis=1)[:, :near], np.argpartition(-second, near - 1, axis=1)[:, :near]
        total = np.take_along_axis(first, i, 1)[:, :, None] + np.take_along_axis(second, j, 1)[:, None, :]
        cells = (i[:, :, None] * count + j[:, None, :]).reshape(len(some), -1)
        best = np.argpartition(-total.reshape(len(some), -1), each - 1, axis=1)[:, :each]
        out[at : at + step] = np.sort(np.take_along_axis(cells, best, 1), axis=1)
    return out


def _sketch_in(count, each):
    """The step that adds each vector's dimension, cells, sign code and correction factor."""

    def sketch(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        known = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            lengths = pc.list_value_length(table["embedding"])
            for dim in pc.unique(lengths).to_pylist():
                part = table.filter(pc.equal(lengths, dim)).combine_chunks()
                if dim not in known:
                    known[dim] = _directions(dim, count)
                rotation, pivots = known[dim]
                unit = _unit(matrix(part["embedding"].combine_chunks()))
                turned = unit @ rotation
                out = {
                    "rep": part["rep"],
                    "copies": part["copies"],
                    "embedding": part["embedding"],
                    "dim": pa.array(np.full(len(unit), dim, "i4")),
                    "cells": pa.array(list(_best_cells(unit, pivots, each))),
                    "code": pa.array([x.tobytes() for x in np.packbits(turned >= 0, axis=1)], pa.binary()),
                    "factor": pa.array(np.abs(turned).sum(axis=1) / np.sqrt(dim)),
                }
                yield from pa.table(out).to_batches()

    return sketch


def _local_roots(n, i, j):
    """The smallest member of each member's group under the pairs (i, j)."""
    import numpy as np

    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links_in(threshold):
    """The task for one pair of blocks of one cell: links and group of each vector that has any."""

    rotations = {}

    def task(key, table):
        import numpy as np
        import pyarrow as pa

        dim, cell, left, right = (x.as_py() for x in key)
        rep, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
        block, factor = table["block"].to_numpy(), table["factor"].to_numpy()
        unit = _unit(matrix(table["embedding"].combine_chunks()))
        cells = matrix(table["cells"].combine_chunks(), "i4")
        step = max(1, (1 << 23) // cells.shape[1] ** 2)
        code = np.frombuffer(b"".join(table["code"].to_pylist()), "u1").reshape(len(rep), -1)
        signs = (np.unpackbits(code, axis=1, count=dim).astype("f4") * 2 - 1) / np.sqrt(dim)
        if dim not in rotations:
            rotations[dim] = _directions(dim)[0]
        turned = (unit @ rotations[dim]).astype("f4")
        error = np.sqrt(np.maximum(0, 1 - factor**2)) / factor * np.sqrt(1 - threshold**2)
        rows, columns = np.flatnonzero(block == left), np.flatnonzero(block == right)
        links = np.zeros(len(rep), "i8")
        pairs = [np.zeros((2, 0), "i8")]
        for at in range(0, len(rows), 256):
            some = rows[at : at + 256]
            estimate = signs[some] @ turned[columns].T / factor[some, None]
            i, j = np.nonzero(estimate + error[some, None] >= threshold - 1e-5)
            i, j = some[i], columns[j]
            if left == right:
                i, j = i[i < j], j[i < j]
            for k in range(0, len(i), step):
                a, b = i[k : k + step], j[k : k + step]
                near = np.einsum("nd,nd->n", unit[a], unit[b]) >= threshold
                a, b = a[near], b[near]
                shared = cells[a][:, :, None] == cells[b][:, None, :]
                here = np.where(shared.any(axis=2), cells[a], np.iinfo("i4").max).min(axis=1) == cell
                a, b = a[here], b[here]
                links += np.bincount(a, copies[b], len(rep)).astype("i8") + np.bincount(b, copies[a], len(rep)).astype("i8")
                pairs.append(np.stack([a, b]))
        i, j = np.concatenate(pairs, axis=1)
        found = links > 0
        return pa.table({"rep": rep[found], "links": links[found], "hub": rep[_local_roots(len(rep), i, j)][found]})

    return task


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id, kept for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows whose cosine with this one reaches the threshold,
    ``component_id`` is the smallest vec_id reachable over such links, and ``kept`` marks the row
    that stays when each group is cut to one. Vectors that are null, empty, all zero or hold null or
    non-finite components link with nothing; vectors of different length never link. Rows that
    repeat a vector are copies of each other, also under one vec_id. Other columns are dropped.
    """
    rows = vectors.select("vec_id", "embedding").withColumn("usable", usable("embedding"))
    rows = rows.withColumn("same", F.when(F.col("usable"), copy_key("embedding")))
    distinct = rows.where("usable").groupBy("same").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    )
    item = distinct.schema["embedding"].dataType.simpleString()
    schema = f"rep long, copies long, embedding {item}, dim int, cells array<int>, code binary, factor double"
    sketches = distinct.where("rep is not null").select("rep", "copies", "embedding").mapInArrow(_sketch_in(*_grid(rows.count())), schema)
    sketches = stored(sketches, "vector-sketches")

    placed = sketches.select("*", F.explode("cells").alias("cell"))
    sizes = placed.groupBy("dim", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(sizes, ["dim", "cell"]).withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    met = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "*", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    )
    links = met.groupBy("dim", "cell", "left", "right").applyInArrow(_links_in(threshold), "rep long, links long, hub long")
    links = stored(links, "vector-links")

    groups = connected_components(links, "rep", "hub")
    totals = links.groupBy("rep").agg(F.sum("links").alias("links"))
    found = (
        distinct.select("same", "rep", "copies")
        .join(totals, "rep", "left")
        .join(groups, F.col("rep") == F.col("node"), "left")
        .select("same", F.coalesce("component", "rep").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    )
    component = F.coalesce("group", "vec_id")
    return join_spread(rows, found, ["same"], "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )
