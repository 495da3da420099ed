"""Each operator of this package over a whole folder of tables, as functions of (spark, folder).

Results that would repeat whole texts give their SHA-256 digests instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail.llm.bpe import encode, read_vocabulary
from mailtrail.llm.chat_format import format_conversations, loss_text, read_turns
from mailtrail.llm.fill_middle import fill_in_middle, restore
from mailtrail.llm.language import identify_language, learn_languages
from mailtrail.llm.mixing import mix_sources, words_taken
from mailtrail.llm.near_copies import near_copy_classes
from mailtrail.llm.near_vectors import near_duplicate_vectors
from mailtrail.llm.neighbours import nearest_neighbours
from mailtrail.llm.personal_data import personal_data
from mailtrail.llm.personal_data import written as written_values
from mailtrail.llm.personal_examples import KINDS as VALUE_KINDS
from mailtrail.llm.repeated_lines import drop_repeated_lines
from mailtrail.llm.secret_spans import KINDS, secret_spans, written
from mailtrail.llm.source_terms import source_divergence
from mailtrail.llm.url_rules import judge_urls

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every embedding at cosine 0.9 or more, its group, and which of each group stays."""
    return near_duplicate_vectors(_read(spark, folder, "embeddings"), 0.9)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes."""
    taken = words_taken(*mix_sources(_read(spark, folder, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return judge_urls(_read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding, by inner product."""
    return nearest_neighbours(_read(spark, folder, "embeddings"), every=20, k=20)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, and which of each class stays."""
    return near_copy_classes(_read(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many are dropped as repeated, and a digest of the rest."""
    kept = drop_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))
    text = F.array_join("_lines", "\n")
    return kept.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"), _digest(text).alias("kept_sha256"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind and where all of them lie."""
    found = secret_spans(_read(spark, folder, "documents").select("doc_id", "text"))

    def of(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    named = F.filter("spans", lambda s: s["kind"] != KINDS.index("entropy"))
    return found.select("doc_id", *map(of, KINDS), _digest(written(named)).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def bpe_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digests of ids and of the text.

    ``vocabulary`` is the path of a vocabulary file; by default word_bpe_49k.json in $TOKENIZER_DIR.
    """
    content = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    both = encode(_read(spark, folder, "documents").select("doc_id", "text"), content, decoded=True)
    return both.select("doc_id", "n_tokens", _digest(F.col("ids")).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256"))


def read_back_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted and read back: turns, text under the loss mask, length, order."""
    done = format_conversations(conversations)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = done.select("*", read_turns("formatted").alias("turns"), loss_text("formatted", "loss_spans").alias("loss"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _digest(F.array_join(turns, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "out_of_order",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _read(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    prototypes = learn_languages(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the output and of the text restored from it."""
    done = fill_in_middle(_read(spark, folder, "documents").select("doc_id", "text"))
    restored = _digest(restore(F.col("output"), F.col("form")))
    return done.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", _digest(F.col("output")).alias("output_sha256"), restored.alias("restored_sha256")
    )


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each source apart."""
    return source_divergence(_read(spark, folder, "documents"))


def found_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: what the patterns find, counted per kind, and where all values lie."""
    found = personal_data(_read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: ~s["tagged"])

    def of(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == VALUE_KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(of, ("email", "ip", "card", "phone")), _digest(written_values(base)).alias("base_sha256"), written_values(F.col("spans")).alias("spans"))
