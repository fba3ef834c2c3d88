"""The whole corpus pipeline on a small table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_hand_on_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    packed = corpus_pipeline.run(spark, odd)
    kept = packed.select("doc_id").distinct().count()
    assert 0 < kept <= docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(30), odd).columns == docs.columns
