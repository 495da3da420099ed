"""How the sources of a language differ in the terms that they use.

Which terms count is found by refining prefixes. First the documents are counted that hold a term starting
with each short byte prefix. Prefixes below the threshold are discarded, and with them all terms that start
so, since no term can stand in more documents than its prefix. What remains is extended, level by level,
and the last extension goes to complete terms, which are counted per source as well. So the long tail of rare strings, which grows with the corpus, is
neither kept in memory nor shuffled as a whole.

Tasks learn which prefixes remain from a bitmap of fixed size over their hashes. Two prefixes may share a
bit; a discarded one is then merely counted again, since every level compares exact counts.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.llm.spread import join_spread
from mailtrail.llm.stored import stored
from mailtrail.llm.text_batches import pieces
from mailtrail.session import ship_package_to_workers

ship_package_to_workers()

#: Bytes of the prefixes on each level before complete terms.
LEVELS = (4, 8)
#: Bits of the bitmap that tells tasks what remains (2 MB).
SLOTS = 1 << 24
#: Rows of counts that a task gathers before it adds them up, and passes them on if that leaves over half.
GATHERED = 1_000_000
#: Ends a complete term, as no term holds it.
END = b"\0"
#: Bytes that separate terms become blanks; A-Z become lower-case; all others stay.
_LETTERS = bytes(b if b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _terms(text):
    """(distinct terms, number of each occurrence's term, number of its row) for an Arrow array of texts."""
    import numpy as np
    import pyarrow as pa

    text = text.cast(pa.large_binary())
    ends = np.frombuffer(text.buffers()[1], "i8")[text.offset : text.offset + len(text) + 1]
    raw = np.frombuffer(text.buffers()[2] or b"", "u1")[ends[0] : ends[-1]]
    data = np.frombuffer(_LETTERS, "u1")[raw]
    inside = data != 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = (ends[:-1] - ends[0])[ends[1:] > ends[:-1]]
    first[starts] = inside[starts]  # a text's first term does not go on from the text before
    at = np.flatnonzero(first)
    offsets = np.r_[np.cumsum(inside)[at] - 1, inside.sum()] if len(at) else np.zeros(1, "i8")
    terms = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets.astype("i8")), pa.py_buffer(data[inside])])
    coded = terms.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype("i8"), np.searchsorted(ends - ends[0], at, "right") - 1


def _slots(langs, terms, size: int):
    """Hashes below SLOTS of the first ``size`` bytes of ``terms``, their end included, and of their languages."""
    import numpy as np
    import pyarrow as pa

    coded = langs.dictionary_encode()
    seeds = np.array([crc32((x or "").encode()) for x in coded.dictionary.to_pylist()], "u8")
    out = seeds[coded.indices.to_numpy()] if len(seeds) else np.zeros(0, "u8")
    terms = terms.cast(pa.large_binary())
    ends = np.frombuffer(terms.buffers()[1], "i8")[terms.offset : terms.offset + len(terms) + 1]
    data = np.r_[np.frombuffer(terms.buffers()[2] or b"", "u1"), np.uint8(0)]
    for n in range(size):
        at = ends[:-1] + n
        byte = np.where(at < ends[1:], data[np.minimum(at, len(data) - 1)], 0).astype("u8")
        out = (out ^ byte) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return (out % np.uint64(SLOTS)).astype("i8")


def _groups(batch, columns: list[str]):
    """(distinct groups as Arrow arrays, number of each row's group)."""
    import numpy as np

    coded = [batch[c].dictionary_encode() for c in columns]
    number = np.zeros(len(batch), "i8")
    for c in coded:
        number = number * len(c.dictionary) + c.indices.to_numpy()
    _, one, number = np.unique(number, return_index=True, return_inverse=True)
    return [batch[c].take(one) for c in columns], number


def _count(columns: list[str], size: int | None, before: int, alive: bytes | None):
    """Per group of ``columns`` and term: docs, the documents that hold it, and n, its occurrences.

    Terms are cut to ``size`` bytes, their end included (None: complete terms), and left out if their first
    ``before`` bytes are not ``alive`` in the language, which is the first column.
    """

    def rows(batch):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        terms, term, row = _terms(batch["text"])
        groups, group = _groups(batch, columns)
        if size:
            ended = pc.binary_join_element_wise(terms, pa.scalar(END, terms.type), pa.scalar(b"", terms.type))
            cut = pc.binary_slice(ended, 0, size).dictionary_encode()
            terms, term = cut.dictionary, cut.indices.to_numpy().astype("i8")[term]
        held, times = np.unique(row * len(terms) + term, return_counts=True)
        key, of, docs = np.unique(group[held // max(len(terms), 1)] * len(terms) + held % max(len(terms), 1), return_inverse=True, return_counts=True)
        n = np.bincount(of, times, len(key)).astype("i8")
        found = [terms.take(pa.array(key % max(len(terms), 1))), *(g.take(pa.array(key // max(len(terms), 1))) for g in groups)]
        table = pa.table([*found[1:], found[0].cast(pa.binary()), pa.array(docs, pa.int64()), pa.array(n)], [*columns, "term", "docs", "n"])
        if alive is not None:
            slot = _slots(found[1], found[0], before)
            table = table.filter(pa.array(np.frombuffer(alive, "u1")[slot >> 3] >> (slot & 7) & 1 == 1))
        return table

    def task(batches):
        import pyarrow as pa

        gathered, size = [], 0

        def added():
            return pa.concat_tables(gathered).group_by([*columns, "term"], use_threads=False).aggregate([("docs", "sum"), ("n", "sum")]).rename_columns([*columns, "term", "docs", "n"])

        for batch in batches:
            for part in pieces(batch):
                gathered.append(rows(part))
                size += len(gathered[-1])
                if size > GATHERED:
                    gathered = [added()]
                    size = len(gathered[0])
                    if size > GATHERED // 2:
                        yield from gathered[0].to_batches()
                        gathered, size = [], 0
        if gathered:
            yield from added().to_batches()

    return task


def _bitmap(prefixes: DataFrame, size: int) -> bytes:
    """Which slots the hashes of ``prefixes`` (lang, term) of ``size`` bytes fall into, in SLOTS bits."""

    def slots(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_slots(batch["lang"], batch["term"], size) + 1)], ["slot"])

    slot = prefixes.select("lang", "term").mapInArrow(slots, "slot long")
    parts = slot.groupBy(F.bitmap_bucket_number("slot").alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    found = {r["at"]: bytes(r["bits"]) for r in parts.collect()}
    part = 4096  # bytes of one part, as Spark's bitmap functions make them
    return b"".join(found.get(n + 1, bytes(part)) for n in range(SLOTS // 8 // part))


def term_counts(docs: DataFrame, least_docs: int = 30, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """lang, source, term, n: occurrences of the terms that at least ``least_docs`` documents of a language hold.

    ``docs`` has lang, source and text without nulls. A term is a run of the letters A-Z, in lower case, and of
    characters beyond ASCII, given as UTF-8 bytes. ``levels`` are the lengths of the prefixes that are counted
    first; more levels suit texts with many long rare strings. The result does not depend on them.
    """
    alive, before = None, 0
    for size in levels:
        counted = docs.select("lang", "text").mapInArrow(_count(["lang"], size, before, alive), "lang string, term binary, docs long, n long")
        alive = _bitmap(counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs), size)
        before = size
    task = _count(["lang", "source"], None, before, alive)
    counted = docs.select("lang", "source", "text").mapInArrow(task, "lang string, source string, term binary, docs long, n long")
    counts = stored(counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")), "terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    return counts.drop("docs").join(kept, ["lang", "term"], "left_semi")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; exact for counts of any size."""
    billionths = (count + 5).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", billionths, (total + 5 * terms).cast("decimal(19,0)")) + 1


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """lang, source, part, item, value, rank: how far each source stands from the others, and what sets it apart.

    Part 'pair': item is another source of the language, value the sum of the differences of all terms'
    shares. Part 'term': item is a term that the source uses more than its language does, value by how
    much; only the ``top`` greatest. Shares are smoothed, in billionths. Null texts, languages and sources
    count as ''. Every group of documents is there, also without terms; an empty table gives no rows.

    One row per term holds its counts in all sources of its language, so sources are compared within
    the row; lists of sources are the only groups that are gathered.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(rows, least_docs), "term-counts")
    kept = counts.select("lang", "term").distinct()

    groups = rows.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    sources = groups.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"), F.coalesce(F.sum("total"), F.lit(0)).alias("total")
    )
    langs = stored(sources.join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left"), "term-sources")

    per_term = counts.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by"), F.sum("n").alias("n"))
    wide = join_spread(per_term, langs, ["lang"], "term")
    found = F.transform("sources", lambda s: F.coalesce(F.try_element_at("by", s["source"]), F.lit(0)))
    shares = F.zip_with("sources", "found", lambda s, n: _share(n, s["total"], F.col("terms")))
    wide = wide.withColumn("found", found).withColumn("shares", shares).withColumn("whole", _share(F.col("n"), F.col("total"), F.col("terms")))

    one = wide.select("lang", "shares", F.posexplode("shares").alias("i", "p"))
    others = F.transform(F.slice("shares", F.col("i") + 2, F.size("shares")), lambda q, j: F.struct((F.col("i") + 1 + j).alias("j"), F.abs(F.col("p") - q).alias("f")))
    sums = one.select("lang", "i", F.inline(others)).groupBy("lang", "i", "j").agg(F.sum("f").alias("f"))
    sums = sums.unionByName(sums.select("lang", F.col("j").alias("i"), F.col("i").alias("j"), "f"))
    every = langs.select("lang", "sources", F.posexplode("sources").alias("i", "s")).select("lang", "i", F.col("s.source").alias("source"), F.posexplode("sources").alias("j", "o"))
    pairs = every.where("i != j").join(sums, ["lang", "i", "j"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("o.source").alias("item"), F.coalesce("f", F.lit(0)).cast("long").alias("value"))

    each = wide.select("lang", "term", "whole", F.inline(F.arrays_zip("sources", "found", "shares")))
    above = each.where((F.col("found") > 0) & (F.col("shares") > F.col("whole")))
    terms = above.select("lang", F.col("sources.source").alias("source"), F.lit("term").alias("part"), F.decode("term", "utf-8").alias("item"), (F.col("shares") - F.col("whole")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [r.withColumn("rank", F.row_number().over(order)) for r in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
