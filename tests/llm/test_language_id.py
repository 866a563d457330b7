"""Parsing against a plain search, and accuracy on held-out documents."""

from __future__ import annotations

import os

import numpy as np
from cases import frame, odd_texts
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.llm import language_id as lid
from tallyspark.llm.toxicity import in_fold


@given(st.binary(max_size=60).map(lambda b: bytes(x % 4 + 1 for x in b)), st.binary(min_size=1, max_size=40).map(lambda b: bytes(x % 5 + 1 for x in b)))
def test_phrases_are_longest_matches(known, text):
    at = plain = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in known:
            size += 1
        at, plain = at + size, plain + 1
    block = np.frombuffer(text, np.uint8)[:, None]
    assert lid.count_phrases(block, np.array([len(text)]), lid.parser(known)).tolist() == [plain]


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    models = lid.learn_languages(docs.where(~in_fold(4, 2)))
    assert all(len(m) <= 32_000 for m in models.values())
    rows = lid.identify(docs, models).join(docs.where(in_fold(4, 2)), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_common_openings_do_not_stand_for_a_language(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("length(text) > 1000")
    opening = docs.where("lang = 'en'").orderBy("doc_id").first().text[:250]
    docs = docs.withColumn("text", F.when(F.col("lang") == "es", F.concat(F.lit(opening + " "), "text")).otherwise(F.col("text")))
    rows = lid.identify(docs, lid.learn_languages(docs.where(~in_fold(4, 2)))).join(docs.where(in_fold(4, 2)), "doc_id").collect()
    spanish = [r.lang_pred for r in rows if r.lang == "es"]
    assert spanish and spanish.count("es") >= 0.9 * len(spanish)
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_few_texts_share_all_symbols(spark):
    text = " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(15_000))
    docs = spark.createDataFrame([(1, "a", text), (2, "b", text), (3, "b", text), (4, "b", "12")], "doc_id long, lang string, text string")
    assert {lang: len(m) > 31_000 for lang, m in lid.learn_languages(docs).items()} == {"a": True, "b": True}
    assert all(len(m) <= 32_000 for m in lid.learn_languages(docs).values())


def test_odd_rows(spark):
    docs = frame(spark, odd_texts() + ["12 %%"])
    models = {"a": lid.symbols("hello there you all").tobytes(), "b": lid.symbols("guten tag").tobytes()}
    rows = {r.doc_id: r for r in lid.identify(docs, models).collect()}
    assert {rows[i].lang_pred for i in (0, 1, 2, len(odd_texts()))} == {"und"}
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert lid.learn_languages(docs) == {}
    assert {r.lang_pred for r in lid.identify(docs, {}).collect()} == {"und"}
    assert lid.identify(docs.limit(0), models).count() == 0


def test_held_out_languages_are_never_learned_from(spark, tiny, scratch):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    docs.withColumn("lang", F.when(in_fold(4, 2), "xx").otherwise(F.col("lang"))).write.parquet(f"{scratch}/documents.parquet")
    first, second = (lid.run_language_id(spark, folder) for folder in (tiny, scratch))
    assert [(f.name, f.dataType.simpleString()) for f in first.schema] == [
        ("doc_id", "bigint"), ("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")]
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_a_hundred_languages_fit_in_a_worker():
    rng = np.random.default_rng(4)
    sizes = [sum(array.nbytes for array in lid.parser((rng.integers(0, 27, 32_000) * rng.integers(0, 2, 32_000)).astype(np.uint8).tobytes()))
             for _ in range(3)]
    assert 100 * max(sizes) < 200e6
