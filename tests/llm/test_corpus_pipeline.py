"""The corpus pipeline end to end, and each stage's promise to the next."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import scale_dir


def test_stages_hand_on_documents(spark, tmp_path):
    docs = spark.read.parquet(f"{scale_dir('sf0.001')}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.collect()}
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scale_dir("sf0.001")).write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids and ids <= before
        before = ids
        assert docs.columns == columns or k == len(corpus_pipeline.STAGES) - 1
    assert {"doc_id", "ids", "n_tokens", "decoded"} <= set(docs.columns)
    assert docs.where("n_tokens > 0").count() > 0


def test_pipeline_runs_on_a_folder(spark):
    assert corpus_pipeline.run(spark, scale_dir("sf0.001")).count() > 0
