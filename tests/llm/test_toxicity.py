"""Held-out accuracy on invented texts, and the odd cases."""

from __future__ import annotations

import pytest
from cases import frame, odd_texts, words
from pyspark.sql import functions as F

from tallyspark.llm import toxicity

# Made up for the test: stand-ins for insults.
INSULTS = ["grobnik", "Zwackel", "plimpf"]


def rows(n, first=0):
    texts, labels = [], []
    for i in range(first, first + n):
        body = words(i, 40 + i % 50).split()
        if i % 5 == 0:
            body.insert(i % len(body), INSULTS[i % 3] + "!!")
            body.insert(i % 7, INSULTS[(i + 1) % 3])
        texts.append(" ".join(body))
        labels.append((i, 0, int(i % 5 == 0)))
    return texts, labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = rows(600)
    return toxicity.train(toxicity.training_rows(frame(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))


def test_held_out_texts(spark, model):
    texts, labels = rows(300, 1000)
    found = toxicity.score_documents(frame(spark, texts, 1000), model).collect()
    right = sum((r.toxicity >= 0.7) == bool(t) for r, (_, _, t) in zip(sorted(found, key=lambda r: r.doc_id), labels))
    assert right >= 0.98 * len(labels)


def test_odd_rows(spark, model):
    docs = frame(spark, odd_texts())
    scores = [r.toxicity for r in toxicity.score_documents(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.drop_toxic(docs.limit(0), model).count() == 0


def test_without_training_rows(spark):
    docs = frame(spark, odd_texts())
    none = spark.createDataFrame([(1, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    model = toxicity.train(toxicity.training_rows(docs, none))
    assert {r.toxicity for r in toxicity.score_documents(docs, model).collect()} == {0.5}


def test_long_text_is_read_to_its_end(model):
    table = model.table()
    body = words(9, 400_000)
    clean, toxic = model.score([body, body + " grobnik Zwackel plimpf"], table)
    assert toxic > clean


def test_features_equal_a_plain_count():
    texts = ["Ab, ab cd!", None, "", "x", words(3, 300), "été -- ÉTÉ"]

    def bucket(gram: bytes) -> int:
        return int.from_bytes(gram, "little") * 0x9E3779B97F4A7C15 % 2**64 >> 64 - toxicity.BUCKET_BITS

    want = set()
    for i, text in enumerate(texts):
        letters = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in (text or "").encode()).lower()
        padded = b" " + b" ".join(letters.split()) + b" "
        want |= {(i, bucket(padded[at:at + n])) for n in toxicity.ORDERS for at in range(len(padded) - n + 1)}
    row, feature = toxicity.ngram_buckets(texts)
    found = set(zip(row.tolist(), feature.tolist()))
    # N-grams over the gap between two texts belong to no text; they hold a zero byte, which no word has.
    assert want <= found and len(found - want) <= 2 * sum(toxicity.ORDERS) * len(texts)


def test_own_columns_stay(spark, model):
    docs = frame(spark, odd_texts()).selectExpr("*", "0.123D AS toxicity", "1 AS Toxicity_")
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and {(r.toxicity, r.Toxicity_) for r in kept.collect()} == {(0.123, 1)}


def test_held_out_labels_are_never_learned_from(spark, tiny, scratch):
    docs, labels = (spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("documents", "labels"))
    held_out = toxicity.in_fold(3, 1)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels.withColumn("toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(f"{scratch}/labels.parquet")
    first, second = (toxicity.run_toxicity(spark, folder) for folder in (tiny, scratch))
    assert [(f.name, f.dataType.simpleString()) for f in first.schema] == [
        ("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    close = {r.doc_id: r.score for r in first.collect()}
    assert all(abs(r.score - close[r.doc_id]) < 1e-6 for r in second.collect())
