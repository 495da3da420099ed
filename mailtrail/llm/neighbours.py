"""Approximate nearest neighbours by largest inner product.

Distinct vectors are dealt by hash into shards of about ``SHARD`` vectors. Each shard is one
hierarchical navigable small-world graph: every vector is on the base level, one in ``THIN`` of a
level is also on the next, and each level links a vector to near ones in different directions.
All links of a graph are one flat array of positions with a fixed number of places per vector,
padded with -1. The graph table has one row per shard and can be written and searched later.

A shard is small enough that the neighbours of each level are found exactly, in blocks, before the
links are chosen; this takes work in proportion to the table. A search walks each shard's graph from
the top for many queries at once. The upper levels only lead to ``ENTRIES`` good places to start from;
on the base level it keeps the ``WIDTH`` best vectors met. The shards' results are merged by score. For largest inner products, vectors are lengthened by one component that gives all
of a shard the same norm, which makes the order by distance the order by inner product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.llm.stored import stored
from mailtrail.llm.vector_columns import copy_key, matrix, usable
from mailtrail.session import ship_package_to_workers

ship_package_to_workers()

SHARD = 8192
QUERIES = 4096
THIN = 16
LINKS = 40
WIDTH = 160
#: Vectors kept on each level above the base.
ENTRIES = 16
INDEX = "dim int, shard int, ids array<array<bigint>>, vectors array<double>, levels array<int>, links array<int>"


def _choose(vectors, members, near=40, forward=20):
    """Links of one level: for each member, LINKS positions within the shard, -1 where unused.

    A near vector is chosen only if it is closer to the member than to all chosen before it, so links
    also leave a crowd; free places go to the nearest others. Links are then made mutual.
    """
    import numpy as np

    x = vectors[members]
    n, square = len(members), (x * x).sum(axis=1)
    near = min(near, n - 1)
    out = np.full((n, LINKS), -1, "i4")
    if near < 1:
        return out
    chosen, ranks = [], []
    for at in range(0, n, 256):
        rows = np.arange(at, min(n, at + 256))
        distance = square[rows, None] + square[None, :] - 2 * x[rows] @ x.T
        distance[np.arange(len(rows)), rows] = np.inf
        found = np.argpartition(distance, near - 1, axis=1)[:, :near]
        own = np.take_along_axis(distance, found, 1)
        order = np.lexsort((found, own), axis=1)
        found, own = np.take_along_axis(found, order, 1), np.take_along_axis(own, order, 1)
        y = x[found]
        between = square[found][:, :, None] + square[found][:, None, :] - 2 * y @ y.transpose(0, 2, 1)
        keep = np.zeros(found.shape, bool)
        for k in range(near):
            keep[:, k] = ~(keep[:, :k] & (between[:, k, :k] < own[:, k, None])).any(axis=1)
        rank = np.argsort(np.argsort(~keep, axis=1, kind="stable"), axis=1)
        used = rank < forward
        chosen.append(np.stack([np.broadcast_to(rows[:, None], found.shape)[used], found[used]]))
        ranks.append(rank[used])
    (i, j), rank = np.concatenate(chosen, axis=1), np.concatenate(ranks)
    i, j, rank = np.concatenate([i, j]), np.concatenate([j, i]), np.concatenate([rank, rank + 0.5])
    order = np.lexsort((rank, j, i))
    order = order[np.r_[True, (np.diff(i[order]) != 0) | (np.diff(j[order]) != 0)]]
    order = order[np.lexsort((rank[order], i[order]))]
    i, j = i[order], j[order]
    place = np.arange(len(i)) - np.searchsorted(i, i)
    fits = place < LINKS
    out[i[fits], place[fits]] = members[j[fits]]
    return out


def _build(key, table):
    """The graph of one shard, as one row."""
    import numpy as np
    import pyarrow as pa

    dim, shard = (x.as_py() for x in key)
    table = table.sort_by("rep")
    vectors = matrix(table["embedding"].combine_chunks())
    norm = (vectors * vectors).sum(axis=1)
    level = np.sqrt(np.maximum(0, norm.max() - norm))
    longer = np.concatenate([vectors, level[:, None]], axis=1)
    order = np.random.default_rng(shard).permutation(len(vectors))
    sizes, links = [], []
    while not sizes or len(order):
        members = np.sort(order)
        sizes.append(len(members))
        links.append(np.concatenate([members[:, None], _choose(longer, members)], axis=1).astype("i4"))
        order = order[: len(order) // THIN]
    arrays = {"ids": table["ids"].to_pylist(), "vectors": vectors.ravel(), "levels": sizes, "links": np.concatenate(links).ravel()}
    kinds = {"ids": pa.list_(pa.list_(pa.int64())), "vectors": pa.list_(pa.float64()), "levels": pa.list_(pa.int32()), "links": pa.list_(pa.int32())}
    head = {"dim": pa.array([dim], pa.int32()), "shard": pa.array([shard], pa.int32())}
    return pa.table(head | {k: pa.array([v], kinds[k]) for k, v in arrays.items()})


def build_index(vectors: DataFrame, k: int = 20) -> DataFrame:
    """One row per shard: its vectors, their row ids and the flat link arrays of all levels.

    ``vectors`` has vec_id and embedding. Equal vectors take one place in a graph, with the k + 1
    smallest of their ids: no result of length k can need more. Unusable vectors are left out.
    """
    rows = vectors.select("vec_id", "embedding").where(usable("embedding") & F.col("vec_id").isNotNull()).withColumn("same", copy_key("embedding"))
    first = Window.partitionBy("same").orderBy("vec_id")
    few = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    distinct = few.groupBy("same").agg(
        F.min("vec_id").alias("rep"), F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("embedding").alias("embedding")
    )
    distinct = stored(distinct.withColumn("dim", F.size("embedding")), "distinct-vectors")
    counts = distinct.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("shards"))
    placed = distinct.join(counts, "dim").withColumn("shard", F.pmod("same.a", "shards").cast("int"))
    return placed.select("dim", "shard", "rep", "ids", "embedding").groupBy("dim", "shard").applyInArrow(_build, INDEX)


def _walk(vectors, links, query, start, width):
    """Best positions and scores per query on one level, walking from the positions ``start``.

    ``links`` has a row for every position of the shard. Each step follows the four best positions of
    every query that it has not followed yet; a query ends when all it keeps have been followed.
    """
    import numpy as np

    q, n = len(query), len(vectors)
    seen = np.zeros((q, n + 1), bool)
    seen[:, n] = True
    rows = np.arange(q)[:, None]
    seen[rows, start] = True
    best, score = start, np.where(start < n, np.einsum("qkd,qd->qk", vectors[np.minimum(start, n - 1)], query), -np.inf)
    done = best >= n
    while True:
        open_ = np.where(done, -np.inf, score)
        take = np.argpartition(-open_, min(3, open_.shape[1] - 1), axis=1)[:, :4]
        useful = np.take_along_axis(open_, take, 1) > -np.inf
        active = np.flatnonzero(useful.any(axis=1))
        if not len(active):
            return best, score
        np.put_along_axis(done, take, True, 1)
        nodes = np.where(useful[active], np.take_along_axis(best[active], take[active], 1), n)
        met = np.sort(links[nodes].reshape(len(active), -1), axis=1)
        met[:, 1:][met[:, 1:] == met[:, :-1]] = n
        fresh = ~seen[active[:, None], met]
        i, j = np.nonzero(fresh)
        node = met[i, j]
        seen[active[i], node] = True
        value = np.einsum("nd,nd->n", vectors[node], query[active[i]])
        place = j if not len(j) else (np.arange(len(i)) - np.searchsorted(i, i))
        room = int(place.max()) + 1 if len(place) else 1
        more, at = np.full((len(active), room), -np.inf, score.dtype), np.full((len(active), room), n)
        more[i, place], at[i, place] = value, node
        every = np.concatenate([score[active], more], axis=1)
        keep = np.argpartition(-every, min(width, every.shape[1]) - 1, axis=1)[:, :width]
        if keep.shape[1] > best.shape[1]:
            pad = ((0, 0), (0, keep.shape[1] - best.shape[1]))
            best, score, done = np.pad(best, pad, constant_values=n), np.pad(score, pad, constant_values=-np.inf), np.pad(done, pad, constant_values=True)
        wide = keep.shape[1]
        best[active, :wide] = np.take_along_axis(np.concatenate([best[active][:, : every.shape[1] - room], at], axis=1), keep, 1)
        done[active, :wide] = np.take_along_axis(np.concatenate([done[active][:, : every.shape[1] - room], at >= n], axis=1), keep, 1)
        score[active, :wide] = np.take_along_axis(every, keep, 1)


def _search(k, width):
    """The task for one shard and one block of queries."""

    def task(key, queries, index):
        import numpy as np
        import pyarrow as pa

        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not len(queries) or not len(index):
            return schema.empty_table()
        dim = key[0].as_py()
        exact = np.array(index["vectors"][0].values).reshape(-1, dim)
        vectors, n = exact.astype("f4"), len(exact)
        flat, sizes = np.array(index["links"][0].values).reshape(-1, LINKS + 1), index["levels"][0].as_py()
        ids, ends = index["ids"][0].values, np.cumsum(sizes)
        names, asked = queries["query_id"].to_numpy(), matrix(queries["embedding"].combine_chunks())
        out = []
        for at in range(0, len(names), 256):
            query = asked[at : at + 256]
            short = (query / np.abs(query).max(axis=1, keepdims=True)).astype("f4")
            best = np.repeat(flat[ends[-1] - sizes[-1] : ends[-1], 0][None, :1].astype("i8"), len(query), 0)
            for end, size in zip(ends[::-1], sizes[::-1], strict=True):
                links = np.full((n + 1, LINKS), n, "i4")
                part = flat[end - size : end]
                links[part[:, 0]] = np.where(part[:, 1:] < 0, n, part[:, 1:])
                best, _ = _walk(vectors, links, short, best, width if size == sizes[0] else min(width, ENTRIES))
            for name, own, found in zip(names[at : at + 256], query, best, strict=True):
                found = found[found < n]
                scores = exact[found] @ own
                top = np.argsort(-scores, kind="stable")
                limit = scores[top[min(len(top), k + 1) - 1]]
                pairs = [(-s, i) for f, s in zip(found, scores, strict=True) if s >= limit for i in ids[int(f)].as_py() if i != name]
                out += [(name, i, -s) for s, i in sorted(pairs)[:k]]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else ((), (), ()), schema.types, strict=True)], schema=schema)

    return task


def search(index: DataFrame, queries: DataFrame, k: int = 20, width: int = WIDTH) -> DataFrame:
    """query_id, rank, vec_id, score: the k nearest found for each of ``queries`` (query_id, embedding).

    A row is never a result of its own query. Ties go to the smaller vec_id; with fewer candidates
    than k all are returned. Unusable queries have no results. Queries meet shards in blocks.
    """
    asked = queries.select("query_id", "embedding").where(usable("embedding") & F.col("query_id").isNotNull()).withColumn("dim", F.size("embedding"))
    blocks = asked.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / QUERIES).cast("int").alias("blocks"))
    shards = index.groupBy("dim").agg(F.max(F.col("shard") + 1).alias("shards"))
    plan = stored(blocks.join(shards, "dim"), "search-plan")
    dealt = asked.join(plan, "dim").select(
        "dim", "query_id", "embedding", F.pmod(F.xxhash64("query_id"), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    )
    graphs = index.join(plan.select("dim", "blocks"), "dim").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    keys = ["dim", "shard", "block"]
    found = dealt.groupBy(keys).cogroup(graphs.groupBy(keys)).applyInArrow(_search(k, width), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """Search all of ``vectors`` for the k nearest of each row whose vec_id is divisible by ``every``."""
    index = stored(build_index(vectors, k), "neighbour-index")
    return search(index, vectors.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id"), k)
