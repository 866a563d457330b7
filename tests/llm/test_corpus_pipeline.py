"""All stages over made-up documents with known copies, leaks and insults."""

from __future__ import annotations

import os

import corpus_pipeline
from cases import frame, odd_texts, words


def test_stages_catch_what_they_should(spark, scratch):
    clean = [words(i, 60) for i in range(40)]
    toxic = [words(900 + i, 30) + " grobnik " + words(950 + i, 30) + " zwackel plimpf" for i in range(20)]
    leak = words(801, 20) + " " + words(800, 15) + " " + words(802, 20)
    near = clean[3] + " end"
    texts = clean + toxic + [leak, clean[0].replace(" ", "\n"), clean[1], near] + [t for t in odd_texts() if isinstance(t, tuple)]
    frame(spark, texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, words(800, 15))], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    labels = [(i, 1, int(40 <= i < 60)) for i in range(60) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    kept = packed - {None, 500}
    assert not kept & set(range(40, 60))
    assert 60 not in kept and len(kept & {0, 61}) == 1 and 62 not in kept
    assert set(range(40)) - kept <= {0, 3}


def test_stages_keep_columns_and_take_empty_tables(spark, scratch):
    docs = frame(spark, odd_texts())
    spark.createDataFrame([(1, "x y")], "item_id long, text string").limit(0).write.parquet(os.path.join(scratch, "benchmark.parquet"))
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").limit(0).write.parquet(os.path.join(scratch, "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0
        out = stage(spark, docs, scratch)
        assert name == "packing" or out.columns == docs.columns
        assert out.count() > 0
