"""Fill-in-the-middle training texts: a document's middle moved behind what surrounds it.

A text is cut between units: a run of the letters A-Z and a-z, or any other single character. The cuts are
found without looking at characters one by one. The UTF-8 bytes of a batch are viewed as 64-bit words, and
a few arithmetic steps mark, in each byte's top bit, the bytes that end a unit. Bit counts per word, summed
up, say how many units stand before any word; so the word with the k-th end is found by a search in
those sums, and the byte in it by clearing the lower marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.llm.text_batches import pieces, with_columns
from mailtrail.session import ship_package_to_workers

ship_package_to_workers()

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ADDED = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def _unit_ends(data, ends):
    """Words whose bytes have the top bit set where a unit ends; ``ends`` are the ends of the texts in ``data``."""
    import numpy as np

    def every(byte):
        return np.uint64(byte * 0x0101010101010101)

    def following(marks):
        """The mark of each byte's right neighbour."""
        out = marks >> np.uint64(8)
        out[:-1] |= marks[1:] << np.uint64(56)
        return out

    padded = np.zeros((len(data) // 8 + 2) * 8, "u1")
    padded[: len(data)] = data
    words = padded.view("<u8")
    top = every(0x80)
    small = (words | every(0x20)) & every(0x7F)
    letter = (small + every(0x80 - ord("a"))) & ~(small + every(0x7F - ord("z"))) & ~words & top
    inner = words & ~(words << np.uint64(1)) & top  # the second and later bytes of a character
    marks = ~((letter & following(letter)) | following(inner)) & top
    marks.view("u1")[ends - 1] = 0x80  # a text's last unit ends with it, whatever text follows
    return marks


def _cut(data, starts, ends, draws):
    """(units in each text, byte positions of its two cuts): the cuts stand after draw % (units + 1) units."""
    import numpy as np

    marks = _unit_ends(data, ends[ends > starts])
    before = np.r_[0, np.cumsum(np.bitwise_count(marks), dtype="i8")]

    def rank(at):
        below = (np.uint64(1) << (at % 8 * 8).astype("u8")) - np.uint64(1)
        return before[at // 8] + np.bitwise_count(marks[at // 8] & below)

    first = rank(starts)
    units = rank(ends) - first
    cuts = []
    for k in np.sort(draws % (units + 1), axis=0):
        target = first + k
        word = np.maximum(np.searchsorted(before, target) - 1, 0)
        left, nth = marks[word], target - before[word]
        for n in range(1, 8):
            left = np.where(nth > n, left & (left - np.uint64(1)), left)
        byte = np.bitwise_count((left & -left) - np.uint64(1)).astype("i8") // 8
        cuts.append(np.where(k > 0, word * 8 + byte + 1, starts))
    return units, cuts


def _rearrange(batches):
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        for part in pieces(batch, "_whole"):
            text = part["_whole"].cast(pa.large_binary())
            offsets = np.frombuffer(text.buffers()[1], "i8")[text.offset : text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2] or b"", "u1")[offsets[0] : offsets[-1]]
            starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
            draws = np.stack([part[c].to_numpy() for c in ("_draw1", "_draw2")])
            units, (one, two) = _cut(data, starts, ends, draws)
            raw = data.tobytes()
            rows = zip(part["_order"].to_pylist(), starts.tolist(), one.tolist(), two.tolist(), ends.tolist(), strict=True)
            output, sizes = [], []
            for order, a, b, c, d in rows:
                prefix, middle, suffix = raw[a:b], raw[b:c], raw[c:d]
                if order == "plain":
                    output.append(raw[a:d])
                elif order == "psm":
                    output.append(b"<P>%b<S>%b<M>%b" % (prefix, suffix, middle))
                else:
                    output.append(b"<S>%b<P>%b<M>%b" % (suffix, prefix, middle))
                sizes.append((None, None) if order == "plain" else (prefix, middle))
            chars = [pc.utf8_length(pa.array([s[i] for s in sizes], pa.binary()).cast(pa.string())).cast(pa.int64()) for i in (0, 1)]
            columns = [c for c, name in zip(part.columns, part.schema.names, strict=True) if name not in ("_whole", "_draw1", "_draw2", "_order")]
            names = [n for n in part.schema.names if n not in ("_whole", "_draw1", "_draw2", "_order")]
            added = [pa.array(units, pa.int64()), part["_order"], *chars, pa.array(output, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, *added], [*names, *ADDED])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with n_units, form, prefix_chars, middle_chars and output after its own columns, but for text.

    form: 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain' (the text itself; then the two
    lengths are null). Plain are ``plain_percent`` of the documents, empty and null texts, and texts that hold
    one of the three marks, so that ``restore`` is exact. All choices are drawn from a hash of ``seed``
    and doc_id: reruns agree, rows with equal ids and texts get equal outputs. Columns with the added names
    are replaced.
    """
    rows = docs.drop(*ADDED)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(n: int) -> Column:
        return F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long")

    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | marked | (draw(2) % 100 >= 100 - plain_percent), "plain")
        .when(draw(3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    ready = rows.select(*rows.drop("text").columns, text.alias("_whole"), draw(0).alias("_draw1"), draw(1).alias("_draw2"), form.alias("_order"))
    schema = with_columns(rows.drop("text").schema, "n_units long, form string, prefix_chars long, middle_chars long, output string")
    return ready.mapInArrow(_rearrange, schema)


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    middle, rest = F.substring_index(output, MIDDLE, -1), F.substring_index(output, MIDDLE, 1)
    after = len(PREFIX) + 1

    def parts(second: str) -> tuple[Column, Column]:
        first = F.substring_index(rest, second, 1)
        return F.substr(first, F.lit(after)), F.substring_index(rest, second, -1)

    prefix, suffix = parts(SUFFIX)
    moved_suffix, moved_prefix = parts(PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(moved_prefix, middle, moved_suffix))
        .otherwise(output)
    )
