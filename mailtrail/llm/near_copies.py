"""Near-duplicate documents by the weighted Jaccard similarity of their five-word shingles.

1. One pass counts in how many documents each word occurs, in a table of fixed size (``BINS``), so
   rarity is known for a corpus of any size. A shingle weighs its number of occurrences times the
   mean inverse document frequency of its words.
2. Improved consistent weighted sampling draws ``BANDS`` x ``ROWS`` samples per document: two
   documents draw the same sample with a probability equal to their weighted Jaccard similarity.
   Each band of samples is one bucket key. At similarity 0.8 two documents share a bucket with
   probability 0.998.
3. Documents are gathered with the smallest document of each bucket they are in, and similarity is
   computed exactly from their texts. Only pairs that are not yet in one group are compared, so a
   crowd of copies takes one comparison per document. Crowds of more than ``CROWD`` documents are
   dealt into parts that are each compared with the crowd's first document.
4. Documents of such crowds that are not in one group yet are thinned by their rarest shingles: two
   similar documents must share one of those that lie before the last ``threshold`` of their weight. Many
   documents around one licence or template drop out here. What stays is compared in full, each
   task taking about ``CROWD`` documents of a crowd and as many that stand apart from its largest group.

Documents with equal weighted shingles are gathered before sampling and count as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtrail.llm.shingles import SPREAD, mix, shingles, word_hashes
from mailtrail.llm.spread import join_spread
from mailtrail.llm.stored import stored
from mailtrail.llm.text_batches import pieces
from mailtrail.operators.graph import connected_components
from mailtrail.session import ship_package_to_workers

ship_package_to_workers()

BINS = 1 << 16
BANDS = 12
ROWS = 4
CROWD = 256
#: Size of the table that orders shingles by how many documents hold them.
SHINGLE_BINS = 1 << 18
#: Shingles of a text that are sampled at a time, so that the work stays in the processor's cache.
BLOCK = 1024
SEED = 20260105


def _count_words(batches):
    """Per task: in how many of its documents the words of each bin occur."""
    import numpy as np
    import pyarrow as pa

    total = np.zeros(BINS, "i8")
    for batch in batches:
        for piece in pieces(batch):
            words, of = word_hashes(piece["text"])
            seen = np.sort(of * BINS + (words >> 48).astype("i8"))
            new = np.diff(seen, prepend=-1) != 0
            total += np.bincount(seen[new] % BINS, minlength=BINS)
    bins = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bin": bins, "n": total[bins]})


def word_rarity(docs: DataFrame) -> list[float]:
    """The inverse document frequency of each word bin over all of ``docs``: BINS numbers."""
    import numpy as np

    counts = docs.select(F.lower("text").alias("text")).mapInArrow(_count_words, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    found = np.array([tuple(r) for r in counts.collect()], "i8").reshape(-1, 2)
    n = np.zeros(BINS)
    n[found[:, 0]] = found[:, 1]
    return (1 + np.log((1 + n.max()) / (1 + n))).astype("f4").tolist()


def _sample(rarity):
    def task(batches):
        import numpy as np
        import pyarrow as pa

        weight = np.array(rarity, "f4")
        rng = np.random.default_rng(SEED)
        # Draws by hash: two gamma variables and a uniform one for every (sample, shingle).
        r = rng.gamma(2, 1, BINS).astype("f4")
        log_c = np.log(rng.gamma(2, 1, BINS)).astype("f4")
        shift = rng.random(BINS).astype("f4")
        level = log_c - r * (1 - shift)
        pick = rng.integers(1 << 62, size=BANDS * ROWS, dtype="u8") * 2 + 1
        every = np.arange(BANDS * ROWS)

        def draw(value, log_w):
            """Each sample of one text, as a hash of the shingle drawn and its step."""
            least, drawn = np.full(BANDS * ROWS, np.inf, "f4"), np.zeros(BANDS * ROWS, "u8")
            for a in range(0, len(value), BLOCK):
                own = value[a : a + BLOCK]
                at = ((own * pick[:, None]) >> 48).view("i8")
                rk = r[at]
                step = np.floor(log_w[a : a + BLOCK] / rk + shift[at])
                log_a = level[at] - rk * step
                first = log_a.argmin(axis=1)
                found = log_a[every, first]
                name = own[first] + step[every, first].astype("i8").view("u8") * SPREAD
                drawn = np.where(found < least, name, drawn)
                least = np.minimum(found, least)
            return drawn

        for batch in batches:
            for piece in pieces(batch):
                words, of = word_hashes(piece["text"])
                value, text, w = shingles(words, of, weight[words >> 48])
                if not len(value):
                    continue
                starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
                log_w = np.log(w).astype("f4")
                drawn = np.stack([draw(value[a:b], log_w[a:b]) for a, b in zip(starts, [*starts[1:], len(value)], strict=True)], axis=1)
                bands = np.zeros((BANDS, len(starts)), "u8")
                for k in range(BANDS * ROWS):
                    bands[k // ROWS] = mix(bands[k // ROWS] * SPREAD + drawn[k] + k)
                scaled = np.round(w * 64).astype("u8")
                same = [np.add.reduceat(mix(value * m) * scaled, starts).view("i8") for m in pick[:2]]
                ids = piece["doc_id"].take(pa.array(text[starts]))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, same), pa.array(list(bands.T.view("i8")))], ["doc_id", "same_a", "same_b", "bands"])

    return task


def _groups(value, text, weight, label, threshold):
    """Join the labels of all texts whose weighted Jaccard similarity reaches the threshold.

    Every pair of texts with different labels is compared, through the shingles that they share;
    the members of the largest group need no comparison with each other.
    """
    import numpy as np

    n = len(label)
    total = np.bincount(text, weight, n)
    first = np.searchsorted(text, np.arange(n + 1))
    order = np.argsort(value, kind="stable")
    posted = value[order]
    open_ = np.ones(n, bool)
    while True:
        groups, size = np.unique(label, return_counts=True)
        waits = np.flatnonzero(open_ & (label != groups[size.argmax()]))
        if not len(waits):
            return label
        one = waits[0]
        open_[one] = False
        own = slice(first[one], first[one + 1])
        a, b = np.searchsorted(posted, value[own]), np.searchsorted(posted, value[own], side="right")
        count = b - a
        hits = order[np.repeat(a - np.cumsum(count) + count, count) + np.arange(count.sum())]
        shared = np.bincount(text[hits], np.minimum(weight[hits], np.repeat(weight[own], count)), n)
        near = shared >= threshold * (total[one] + total - shared) * (1 - 1e-9)
        near[one] = True
        joined = np.isin(label, label[near])
        label[joined] = label[joined].min()


def _compare(rarity, threshold):
    """The task for one part: links from each document to the first of its group."""

    def task(key, table):
        import numpy as np
        import pyarrow as pa

        table = table.sort_by("doc_id").combine_chunks()
        words, of = word_hashes(table["text"].combine_chunks())
        value, text, weight = shingles(words, of, np.array(rarity, "f4")[words >> 48])
        ids, before = table["doc_id"].to_numpy(), table["label"].to_numpy()
        label = np.unique(before, return_inverse=True)[1]
        label = _groups(value, text, weight, label, threshold)
        _, first, back = np.unique(label, return_index=True, return_inverse=True)
        hub = ids[first][back]
        return pa.table({"doc_id": ids, "hub": hub}).filter(pa.array(ids != hub))

    return task


def _verify(parts: DataFrame, docs: DataFrame, rarity, threshold: float) -> DataFrame:
    """Compare the documents of each part (part, doc_id, label), texts joined by id."""
    texts = docs.select("doc_id", F.lower("text").alias("text"))
    task = _compare(rarity, threshold)
    return stored(parts.join(texts, "doc_id").groupBy("part").applyInArrow(task, "doc_id long, hub long"), "document-links")


def _count_shingles(batches):
    """Per task: how many distinct shingles of its documents fall into each bin."""
    import numpy as np
    import pyarrow as pa

    total = np.zeros(SHINGLE_BINS, "i8")
    for batch in batches:
        for piece in pieces(batch):
            words, of = word_hashes(piece["text"])
            value = shingles(words, of, np.ones(len(words)))[0]
            total += np.bincount((value % SHINGLE_BINS).astype("i8"), minlength=SHINGLE_BINS)
    bins = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bin": bins, "n": total[bins]})


def _rarest(rarity, held, threshold):
    """The task that lists the shingles of each document, rarest first, until less than ``threshold`` of its weight is left."""

    def task(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for piece in pieces(batch):
                words, of = word_hashes(piece["text"])
                value, text, weight = shingles(words, of, np.array(rarity, "f4")[words >> 48])
                order = np.lexsort((value, held[(value % SHINGLE_BINS).astype("i8")], text))
                value, weight = value[order], weight[order]
                total = np.bincount(text, weight, len(piece))
                before = np.cumsum(weight) - weight - (np.cumsum(total) - total)[text]
                first = before <= (1 - threshold) * total[text] * (1 + 1e-6) + 1e-6
                at = pa.array(text[first])
                yield pa.RecordBatch.from_arrays([piece["doc_id"].take(at), piece["label"].take(at), pa.array(value[first].view("i8"))], ["doc_id", "label", "value"])

    return task


def _may_link(texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """doc_id of all ``texts`` (doc_id, label, text) that can be similar to one with another label."""
    import numpy as np

    counts = texts.select("text").mapInArrow(_count_shingles, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    found = np.array([tuple(r) for r in counts.collect()], "i8").reshape(-1, 2)
    held = np.zeros(SHINGLE_BINS, "i8")
    held[found[:, 0]] = found[:, 1]
    rarest = stored(texts.mapInArrow(_rarest(rarity, held, threshold), "doc_id long, label long, value long"), "rarest-shingles")
    met = rarest.groupBy("value").agg(F.min("label").alias("one"), F.max("label").alias("other")).where("one <> other").select("value")
    return join_spread(rarest.select("doc_id", "value"), met, ["value"], "doc_id").select("doc_id").distinct()


def _meetings(crowds: DataFrame) -> DataFrame:
    """Parts (part, doc_id, label) of bounded size in which all documents of a crowd (hub, doc_id, label) with different labels meet."""
    groups = crowds.groupBy("hub", "label").agg(F.count(F.lit(1)).alias("n"))
    main = groups.groupBy("hub").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"),
        F.ceil(F.sum("n") / CROWD).alias("parts"),
        F.ceil((F.sum("n") - F.max("n")) / CROWD).alias("blocks"),
    )
    dealt = crowds.join(main.where("blocks > 0"), "hub")
    dealt = dealt.withColumns({"at": F.pmod(F.xxhash64("doc_id"), "parts"), "block": F.pmod(F.xxhash64("doc_id", F.lit(1)), "blocks")})
    zero, one = F.lit(0).cast("long"), F.lit(1)
    every = dealt.withColumn("block", F.explode(F.sequence(zero, F.col("blocks") - one)))
    apart = dealt.where("label <> main").withColumn("at", F.explode(F.sequence(zero, F.col("parts") - one)))
    part = F.struct("hub", "at", "block").alias("part")
    return every.select(part, "doc_id", "label").unionByName(apart.select(part, "doc_id", "label")).distinct()


def near_copy_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, class_id, kept: one row for each row of ``docs`` (doc_id, text; other columns ignored).

    Two documents are linked when their weighted Jaccard similarity reaches ``threshold``;
    ``class_id`` is the smallest doc_id of those linked directly or through others, and ``kept`` marks
    the document that stays. Texts that are null or hold no word are linked with nothing, nor are
    rows without doc_id. Rows that share a doc_id are one document. Case and punctuation are ignored.
    """
    known = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    rarity = word_rarity(known)
    sketch = "doc_id long, same_a long, same_b long, bands array<long>"
    samples = stored(known.select("doc_id", F.lower("text").alias("text")).mapInArrow(_sample(rarity), sketch), "document-samples")

    same = ["same_a", "same_b"]
    firsts = samples.groupBy(same).agg(F.min("doc_id").alias("hub"))
    copies = join_spread(samples.select("doc_id", *same), firsts, same, "doc_id").where("doc_id <> hub").select("doc_id", "hub")
    distinct = samples.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select("doc_id", F.posexplode("bands").alias("band", "value"))

    crowded = distinct.groupBy("band", "value").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub <> last")
    crowded = crowded.select("band", "value", "hub")
    members = stored(join_spread(distinct, crowded, ["band", "value"], "doc_id").select("hub", "doc_id").distinct(), "crowd-members")

    sizes = members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / CROWD).cast("int").alias("parts"))
    shelves = members.count() // CROWD + 1
    placed = members.join(sizes, "hub").withColumn("at", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    # Small crowds share a part; a large one has parts of its own, each with the crowd's first document.
    shelf = F.when(F.col("parts") == 1, F.struct(F.lit(-1).cast("long").alias("hub"), F.pmod(F.xxhash64("hub"), F.lit(shelves)).alias("at")))
    placed = stored(placed.withColumn("part", F.coalesce(shelf, F.struct("hub", F.col("at").cast("long").alias("at")))), "crowd-parts")
    hubs = sizes.where("parts > 1").select(
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("at"), F.col("hub").alias("doc_id"), "hub"
    )
    hubs = hubs.select(F.struct("hub", F.col("at").cast("long").alias("at")).alias("part"), "doc_id")
    first = placed.select("part", "doc_id").unionByName(hubs).distinct().withColumn("label", F.col("doc_id"))
    # Crowds grow with the corpus: texts come to them by the same join at every size.
    links = _verify(first.hint("merge"), known, rarity, threshold)

    large = placed.where("parts > 1").select("hub", "doc_id")
    labels = connected_components(links, "doc_id", "hub").withColumnRenamed("node", "doc_id")
    large = stored(large.join(labels, "doc_id", "left").select("hub", "doc_id", F.coalesce("component", "doc_id").alias("label")), "large-crowds")
    mixed = large.groupBy("hub").agg(F.min("label").alias("one"), F.max("label").alias("other")).where("one <> other").select("hub")
    mixed = large.join(mixed, "hub", "left_semi")
    texts = stored(mixed.select("doc_id", "label").distinct().join(known.select("doc_id", F.lower("text").alias("text")), "doc_id"), "crowd-texts")
    open_ = stored(mixed.join(_may_link(texts, rarity, threshold), "doc_id", "left_semi"), "open-crowds")
    more = _verify(_meetings(open_), texts.select("doc_id", "text"), rarity, threshold)

    every = copies.unionByName(links).unionByName(more)
    classes = connected_components(every, "doc_id", "hub")
    found = docs.select("doc_id").join(classes, F.col("doc_id") == F.col("node"), "left")
    group = F.coalesce("component", "doc_id")
    return found.select("doc_id", group.alias("class_id"), group.eqNullSafe(F.col("doc_id")).alias("kept"))
