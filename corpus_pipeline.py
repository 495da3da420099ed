"""From raw documents to a tokenized training corpus, in five stages.

``STAGES`` names each stage and its function of (spark, docs, folder). Every stage works on all that its
predecessor kept; all but the last return the columns of the documents table. ``run`` applies them to
the folder's documents and writes each result below the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail.llm.bpe import encode, read_vocabulary
from mailtrail.llm.language import UNKNOWN, identify_language, learn_languages
from mailtrail.llm.mixing import mixed_texts
from mailtrail.llm.near_copies import near_copy_classes
from mailtrail.llm.repeated_lines import drop_repeated_lines
from mailtrail.session import scratch_path

#: Below this cosine a text is not in any language that the labelled documents have.
LEAST_SCORE = 0.05


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or unlike all languages that the labelled ones teach."""
    known = identify_language(docs, learn_languages(docs))
    return known.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one; every document stays."""
    kept = drop_repeated_lines(docs).withColumn("text", F.array_join("_lines", "\n"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return docs.join(near_copy_classes(docs).where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or cut documents so that each source has its share of the words."""
    return mixed_texts(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, their number, and the text they stand for."""
    content = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encode(docs.select("doc_id", "lang", "source", "text"), content, decoded=True).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_common_lines),
    ("near copies", drop_near_copies),
    ("mixing", mix_by_source),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
