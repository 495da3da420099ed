"""Encoding and decoding with a byte-pair vocabulary whose tokens may end words.

Within a word, the token that ends a prefix's encoding depends on the prefix alone: it is the one
vocabulary token that ends the prefix and is stable beside the last token of what stands before it.
So the distinct words of a batch are put in order, which is a depth-first walk through their trie:
the last tokens along the current path stand on a stack, a word keeps the part it shares with the
one before, and every shared prefix is computed once. A word's tokens are read off backwards.

Two tokens are stable side by side if no merge across their border comes before the merges that made
them. Splitting text into words uses the vocabulary file's own rules. Tasks need no files: the
vocabulary (a bounded file) is sent with the task.
"""

from __future__ import annotations

import json
import re
from itertools import chain
from os.path import commonprefix
from pathlib import Path
from struct import pack
from unicodedata import normalize

from pyspark.sql import DataFrame

from mailtrail.llm.text_batches import pieces, with_columns
from mailtrail.session import ship_package_to_workers

ship_package_to_workers()

#: Pieces of text whose encodings a task remembers before it starts anew.
REMEMBERED = 500_000
#: Characters outside scripts whose case, composition and white space are the same in all versions of
#: Unicode and do not depend on their neighbours; texts with any go through the vocabulary's own rules.
UNSETTLED = re.compile("[^\\x00-\\x1b\\x20-\\u024f\\u0410-\\u044f\\u2010-\\u2027\\u3041-\\u3096\\u30a1-\\u30fa\\u4e00-\\u9fa5\\uac00-\\ud7a3]")

#: The white space among the settled characters.
SETTLED_BLANKS = r"[\t-\r\x{85}\x{a0}]"


#: By so many last characters of a prefix the longest token is known that may end it.
TAIL = 4


class WordEncoder:
    """Encodes words (in the vocabulary's byte alphabet) by walking their trie depth first."""

    def __init__(self, model: dict) -> None:
        self.ids = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged = {}
        self.parts = {}
        for rank, (a, b) in enumerate(pairs):
            self.merged[self.ids[a], self.ids[b]] = rank
            self.parts.setdefault(self.ids[a + b], (rank, self.ids[a], self.ids[b]))
        self.borders = {}
        # By the last TAIL characters of a token (and the mark of a word's end): the longest such token.
        self.reach = {}
        for t in self.ids:
            size = len(t) - len(self.end) if self.end and t.endswith(self.end) and t != self.end else len(t)
            tail = t[max(0, size - TAIL) :]
            self.reach[tail] = max(size, self.reach.get(tail, TAIL - 1))
        self.whole = {t: i for t, i in self.ids.items() if i not in self.parts or self._stable(*self.parts[i][1:], self.parts[i][0])}

    def _stable(self, left: int, right: int, own: int | None = None) -> bool:
        """True if no merge joins ``left`` and ``right`` before they are complete.

        Goes back in time: the part that was merged last is undone first, and what then stood at the
        border must not have merged earlier. ``own`` is a merge of the two that is meant to happen.
        """
        until, in_right = float("inf"), False
        while True:
            rank = self.merged.get((left, right))
            if rank is not None and rank != own and (rank < until or rank == until and in_right):
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                until, left, in_right = a[0], a[2], False
            else:
                until, right, in_right = b[0], b[1], True
            own = None

    def _last(self, text: str, size: int, stack: list) -> tuple[int, int] | None:
        """(token, its length) that ends the encoding of ``text``, given those of its prefixes.

        ``size`` is the number of characters without the mark of a word's end.
        """
        whole, borders = self.whole, self.borders
        for start in range(max(0, size - self.reach.get(text[max(0, size - TAIL) :], TAIL - 1)), size):
            token = whole.get(text[start:])
            if token is None:
                continue
            if not start:
                return token, size
            before = stack[start - 1]
            if before is None:
                continue
            border = (before[0], token)
            stable = borders.get(border)
            if stable is None:
                stable = borders[border] = self._stable(*border)
            if stable:
                return token, size - start
        return None

    def encode(self, words: set[str]) -> dict[str, bytes]:
        """The packed ids of all ``words``, in one walk."""
        known, stack, path = {}, [], ""
        for word in sorted(words):
            shared = len(commonprefix((path, word)))
            del stack[shared:]
            path = word[:-1] if self.end else word
            for n in range(len(stack) + 1, len(path) + 1):
                stack.append(self._last(word[:n], n, stack))
            last = self._last(word + self.end, len(word), stack) if self.end else stack[-1]
            ids, at = [], len(word)
            while last is not None:
                ids.append(last[0])
                at -= last[1]
                last = stack[at - 1] if at else None
            known[word] = pack(f"<{len(ids)}I", *reversed(ids))
        return known


#: How byte-level vocabularies write bytes: those that show as one character in Latin-1 as that character,
#: the others, in order, as the characters from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_ALPHABET = dict.fromkeys(_SHOWN) | {b: 256 + n for n, b in enumerate(sorted({*range(256)} - {*_SHOWN}))}
BYTE_ALPHABET = {b: b if c is None else c for b, c in BYTE_ALPHABET.items()}


class Codec:
    """Whole texts to ids and back, for one vocabulary file's content.

    The file's rules must end words at white space and drop it, so that what stands between two
    blanks is always encoded alike. Ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, content: str) -> None:
        import pyarrow as pa
        from tokenizers import Tokenizer

        spec = json.loads(content)
        self.rules = Tokenizer.from_str(content)
        self.pattern = self._word_pattern(spec["pre_tokenizer"])
        self.words = WordEncoder(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        named = {i: t for t, i in {**spec["model"]["vocab"], **self.special}.items()}
        self.names = pa.array([named.get(i, "") for i in range(max(named) + 1)], pa.large_string())
        self.known = {}

    @staticmethod
    def _word_pattern(rules: dict):
        """The pattern of words, if the file's rules are one pattern and then the byte alphabet; else None."""
        import regex

        steps = rules.get("pretokenizers", [])
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or steps[1]["use_regex"] or steps[1]["add_prefix_space"]:
            return None
        split = steps[0]
        return regex.compile(split["pattern"]["Regex"]) if split["invert"] and split["behavior"] == "Removed" and "Regex" in split["pattern"] else None

    def _normal(self, text: str) -> str:
        """``text`` normalized; special tokens stand alone and in capitals, which normal text no longer has."""
        if self.cut and self.cut.search(text):
            return " ".join(p.upper() if p in self.special else self._normal(p) for p in self.cut.split(text))
        return self.rules.normalizer.normalize_str(text) if UNSETTLED.search(text) else normalize("NFC", text).lower()

    def _words(self, piece: str) -> list[str]:
        """The words of a piece, in the byte alphabet."""
        if self.pattern and piece.isascii() and piece.isprintable():
            return self.pattern.findall(piece)
        if self.pattern and not UNSETTLED.search(piece):
            return [w.encode().decode("latin-1").translate(BYTE_ALPHABET) for w in self.pattern.findall(piece)]
        return [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(piece)]

    def encode(self, texts):
        """The packed ids of each text in an Arrow array, as an Arrow array; a null has none.

        Each distinct piece between blanks is encoded once and remembered from call to call.
        """
        import pyarrow as pa
        import pyarrow.compute as pc

        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.words.borders.clear()
        known = self.known
        known.update((t.upper(), pack("<I", i)) for t, i in self.special.items())
        normal = pa.array([self._normal(t or "") for t in texts.to_pylist()], pa.large_string())
        split = pc.split_pattern(pc.replace_substring_regex(normal, SETTLED_BLANKS, " "), " ")
        pieces = split.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = {p: self._words(p) for p in distinct if p not in known}
        ids = self.words.encode(set(chain.from_iterable(new.values())))
        known.update((p, b"".join(map(ids.__getitem__, words))) for p, words in new.items())
        encoded = pa.array([known[p] for p in distinct], pa.large_binary()).take(pieces.indices)
        return pc.binary_join(type(split).from_arrays(split.offsets, encoded), pa.scalar(b"", pa.large_binary())).cast(pa.binary())

    def decode(self, packed):
        """The tokens' own texts, joined by one blank: the file names no decoder that would say more.

        Takes and returns an Arrow array; a null has no ids.
        """
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        rows = [i or b"" for i in packed.to_pylist()]
        ends = pa.array(np.cumsum([0, *map(len, rows)]) // 4, pa.int64())
        tokens = self.names.take(pa.array(np.frombuffer(b"".join(rows), "<u4")))
        return pc.binary_join(pa.LargeListArray.from_arrays(ends, tokens), pa.scalar(" ", pa.large_string())).cast(pa.string())


def read_vocabulary(path: str) -> str:
    """The content of a vocabulary file, to pass on to ``encode`` and ``decode``."""
    return Path(path).read_text(encoding="utf-8")


def _codec(content: str) -> Codec:
    """The codec that this worker process last used, if it is for the same file, with all that it remembers."""
    import sys
    import types

    # Functions are sent by value, so a task's own globals end with it; a module entry stays with the process.
    kept = sys.modules.setdefault("_word_codec_of_this_process", types.ModuleType("_word_codec_of_this_process"))
    if getattr(kept, "content", None) != content:
        kept.codec, kept.content = Codec(content), content
    return kept.codec


def _codec_task(content, encodes, decodes):
    """Add the columns that ``encode`` and ``decode`` promise."""

    def task(batches):
        import gc

        import pyarrow as pa
        import pyarrow.compute as pc

        codec = _codec(content)
        gc.disable()  # the remembered encodings hold no cycles, and searching them for some takes long
        try:
            for batch in batches:
                for part in pieces(batch, "text" if encodes else "ids"):
                    more = {}
                    if encodes:
                        more["ids"] = codec.encode(part["text"])
                        more["n_tokens"] = pc.divide(pc.binary_length(more["ids"]).cast(pa.int64()), 4)
                    if decodes:
                        more["decoded"] = codec.decode(more["ids"] if encodes else part["ids"])
                    yield pa.RecordBatch.from_arrays([*part.columns, *more.values()], [*part.schema.names, *more])
        finally:
            gc.enable()

    return task


def encode(docs: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids`` and ``n_tokens`` after its own columns.

    ``ids`` are the token ids of the column text as little-endian unsigned 32-bit integers; a null or
    empty text has none. With ``decoded``, the text that the ids stand for follows, made in the same
    tasks. Columns of ``docs`` with these names are replaced.
    """
    rows = docs.drop("ids", "n_tokens", *["decoded"] * decoded)
    schema = with_columns(rows.schema, "ids binary, n_tokens bigint" + ", decoded string" * decoded)
    return rows.mapInArrow(_codec_task(vocabulary, True, decoded), schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its column ids, after its own columns."""
    rows = encoded.drop("decoded")
    return rows.mapInArrow(_codec_task(vocabulary, False, True), with_columns(rows.schema, "decoded string"))
