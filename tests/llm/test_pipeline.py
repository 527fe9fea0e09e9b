"""The corpus pipeline over the smallest sample tables."""

from __future__ import annotations

import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))


def test_pipeline_keeps_clean_documents_once(spark, small_dir):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, small_dir)
    before = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert set(before.columns) < set(out.columns)
    assert 0.5 * before.count() < out.count() < before.count()
    assert out.select("doc_id").distinct().count() == out.count()


def test_duplicates_are_decided_by_row(spark):
    import corpus_pipeline

    text = "the river runs under seven quiet bridges while the lanterns fold and the engines hum"
    other = "nobody counts the orchard walls twice because the distant maps are always a little wrong"
    rows = [(5, text), (3, text), (3, text), (3, other), (None, text), (None, other + " today"), (7, None), (7, "")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, score long")
    out = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert out.columns == docs.columns
    kept = [(r["doc_id"], r["text"]) for r in out.collect()]
    assert sorted(kept, key=str) == sorted([(3, text), (3, other), (7, None), (7, "")], key=str)
    assert corpus_pipeline.keep_one_of_each(spark, docs.where("false"), "").count() == 0
