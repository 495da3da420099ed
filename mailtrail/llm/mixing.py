"""Mixing sources to target weights.

The words of each source are laid end to end and cut into blocks of ``BLOCK_WORDS``. A source's target
sets how many slots it fills; a multinomial draw deals them over the output shards. A source's k-th
slot takes the block that a pseudorandom permutation of its block numbers gives for k, and each
further round through the blocks has a permutation of its own, so no block is taken again before
all others were. Slots and blocks then meet in a join on (source, block number).

Only ids, sizes and positions are shuffled. A source of any size is laid out in ``STRIPES`` parts,
so no task holds a whole source. One row per source is the only table that is ordered as a whole.
Results depend on the rows alone, not on their order or partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.llm.stored import stored
from mailtrail.session import ship_package_to_workers

ship_package_to_workers()

WORD = r"[^\x20\x09-\x0D]+"
NEXT_WORD = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 17
STRIPES = 4096
WEIGHTS = (5.0, 2.0, 1.0)
MOST = 3
SEED = 20260105


def source_targets(sized: DataFrame, weights=WEIGHTS, most: int = MOST) -> DataFrame:
    """source, source_no, source_size, target, blocks and slots for each source of ``sized`` (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and share the sum of all sizes
    by them. No target is above ``most`` times its source's size; what is cut off goes to the others
    by weight. That is one level for target / weight: the highest reached when sources are filled up in
    the order of size / weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("source_no", F.row_number().over(by_name))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    whole = Window.partitionBy()
    fill = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    left = F.sum("source_size").over(whole) - F.sum("limit").over(fill) + F.col("limit")
    sharing = F.sum("weight").over(whole) - F.sum("weight").over(fill) + F.col("weight")
    sources = sources.withColumn("level", left / sharing).withColumn("level", F.max("level").over(whole))
    sources = sources.withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = F.when(blocks > 0, F.least(blocks * most, F.round(F.col("target") * blocks / F.col("source_size")).cast("long")))
    return sources.select(
        "source", "source_no", "source_size", "target", blocks.alias("blocks"), F.coalesce(slots, F.lit(0)).alias("slots")
    )


def _permuted(index, size: int, seed: int):
    """The places of ``index`` in a pseudorandom permutation of range(size): a Feistel network over the
    next larger even power of two, walked on from places outside the range."""
    import numpy as np

    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng([SEED, seed, size]).integers(1 << 62, size=4, dtype="u8")
    out = index.astype("u8")
    walk = np.ones(len(out), bool)
    while walk.any():
        left, right = out[walk] >> half, out[walk] & mask
        for key in keys:
            turned = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            turned = (turned ^ (turned >> 29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((turned >> 32) & mask)
        out[walk] = (left << half) | right
        walk = out >= size
    return out.astype("i8")


def _draw(shards):
    """Draw how many of each source's slots lie in each output shard, and where they start."""

    def task(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for source, blocks, slots in zip(*(batch[c].to_pylist() for c in ("source_no", "blocks", "slots")), strict=True):
                counts = np.random.default_rng([SEED, source]).multinomial(slots, np.full(shards, 1 / shards))
                ends = np.cumsum(counts)
                columns = {"source_no": np.full(shards, source, "i4"), "blocks": np.full(shards, blocks), "shard": np.arange(shards, dtype="i4")}
                yield pa.RecordBatch.from_pydict(columns | {"a": ends - counts, "b": ends})

    return task


def _fill(batches):
    """Name the block that fills each slot."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        for source, blocks, shard, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for at in range(a, b, 1 << 18):
                k = np.arange(at, min(b, at + (1 << 18)))
                turn = k // blocks
                block = np.concatenate([_permuted(k[turn == t] % blocks, blocks, source * 1000 + int(t)) for t in np.unique(turn)])
                columns = {"source_no": np.full(len(k), source, "i4"), "shard": np.full(len(k), shard, "i4")}
                yield pa.RecordBatch.from_pydict(columns | {"block": block, "turn": turn.astype("i4"), "slot": k})


def mix_sources(docs: DataFrame, weights=WEIGHTS, most: int = MOST) -> tuple[DataFrame, DataFrame]:
    """(documents, pieces) of the mixture of ``docs`` (doc_id, text, source).

    documents: doc_id, size (words), source, source_size, target, source_no, start (its first word's
    place in the source); one row per input row. A null text has size 0. pieces: which words of which
    document fill each slot (shard, source_no, slot, turn, doc_id, start, first, words). An empty
    table gives two empty ones.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = stored(sized, "document-sizes")
    targets = stored(source_targets(sized, weights, most), "source-targets")
    total = targets.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]

    known = targets.select(F.col("source").alias("name"), "source_no", "source_size", "target")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = rows.withColumn("stripe", F.pmod(F.xxhash64("doc_id"), F.lit(STRIPES)).cast("int"))
    inside = Window.partitionBy("source_no", "stripe").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("source_no").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    stripes = rows.groupBy("source_no", "stripe").agg(F.sum("size").alias("n"))
    stripes = stripes.select("source_no", "stripe", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    placed = rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(stripes, ["source_no", "stripe"])
    placed = stored(placed.withColumn("start", F.col("offset") + F.col("within")).drop("offset", "within", "stripe"), "documents-in-sources")

    last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    cut = placed.where("size > 0").select("*", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), last)).alias("block"))
    first = F.greatest(F.col("block") * BLOCK_WORDS, "start") - F.col("start")
    words = F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("start") + F.col("size")) - F.col("start") - first
    cut = cut.select("source_no", "block", "doc_id", "start", first.alias("first"), words.alias("words"))
    filled = targets.where("slots > 0").select("source_no", "blocks", "slots")
    drawn = filled.mapInArrow(_draw(total // SHARD_SLOTS + 1), "source_no int, blocks long, shard int, a long, b long")
    slots = drawn.repartition("source_no", "shard").mapInArrow(_fill, "source_no int, shard int, block long, turn int, slot long")
    # Spark takes the slots for as few as the rows they are drawn from, so it is told not to broadcast them.
    pieces = slots.hint("merge").join(cut, ["source_no", "block"])
    return placed, pieces.select("shard", "source_no", "slot", "turn", "doc_id", "start", "first", "words")


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """``documents`` of a mixture with ``taken``: how many of their words it takes, repeats counted."""
    taken = pieces.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    joined = documents.join(taken, ["source_no", "start"], "left")
    return joined.withColumn("taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0))


def mixed_texts(docs: DataFrame, weights=WEIGHTS, most: int = MOST) -> DataFrame:
    """The texts of the mixture of ``docs``, in the columns of ``docs``.

    A document has one row for each run of its words that one round through its source takes, so a round
    that takes all of it gives it whole (but for white space at the start). doc_id must be unique.
    """
    _, pieces = mix_sources(docs, weights, most)
    run = F.struct(F.col("first").alias("a"), (F.col("first") + F.col("words")).alias("b"))
    runs = pieces.groupBy("doc_id", "turn").agg(F.sort_array(F.collect_list(run)).alias("runs"))

    def join(done, x):
        end = F.element_at(done, -1)
        longer = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(end["a"].alias("a"), x["b"].alias("b"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["b"] == x["a"]), longer).otherwise(F.concat(done, F.array(x)))

    none = F.expr("cast(array() as array<struct<a: bigint, b: bigint>>)")
    runs = runs.select(F.col("doc_id").alias("_id"), F.aggregate("runs", none, join).alias("_runs"))
    runs = runs.groupBy("_id").agg(F.flatten(F.collect_list("_runs")).alias("_runs"))

    def add(done, run):
        part = F.slice(done["words"], run["a"].cast("int") + 1, (run["b"] - run["a"]).cast("int"))
        return F.struct(done["words"].alias("words"), F.array_append(done["texts"], F.array_join(part, "")).alias("texts"))

    # The text is split once, as the start of the walk over its runs; a plain column would be split for each run.
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), NEXT_WORD)
    start = F.struct(words.alias("words"), F.expr("cast(array() as array<string>)").alias("texts"))
    texts = F.aggregate("_runs", start, add, lambda done: done["texts"])
    joined = docs.join(runs, F.col("doc_id").eqNullSafe(F.col("_id")))
    mixed = joined.select(*[F.explode(texts).alias("text") if c == "text" else c for c in docs.columns])
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
