"""Shared passages against a plain word-by-word search."""

from __future__ import annotations

import hashlib
import re

import pytest
from cases import frame, odd_texts, words
from pyspark.sql import functions as F

from tallyspark.llm import decontamination as deco

ITEMS = [(1, words(50, 25)), (2, words(51, 10)), (10, "short ITEM here"), (11, words(50, 14)), (12, None), (13, " ,. "), (None, words(52, 11)), (14, "one")]


def split(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(text):
    own, hit, items = split(text), set(), set()
    for item_id, item in ITEMS:
        w = split(item)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == w[i:i + n]:
                    hit.update(range(j, j + n))
                    items |= {str(item_id)} - {"None"}
    return len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def texts():
    passage = words(50, 25).split()
    return [t for t in odd_texts() if not isinstance(t, tuple)] + [
        words(60, 30) + " " + " ".join(passage[3:14]) + "; " + words(61, 5), "!".join(passage).upper(), " ".join(passage[:9]),
        " ".join(passage[2:12] + passage[2:12]), "a short item here, and SHORT-item/here", words(52, 11), words(51, 9), words(51, 10) + " x"]


@pytest.mark.parametrize("most", [200_000, 3])
def test_matches_plain_search(spark, most):
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    given = texts()
    found = deco.contamination(frame(spark, given), bench, most_windows=most).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, len(r["items"]), hashlib.sha256(",".join(r["items"]).encode()).hexdigest()) for r in found}
    assert got == {i: plain(t) for i, t in enumerate(given)}


def test_documents_and_spans_go(spark):
    bench = spark.createDataFrame(ITEMS[:2], "item_id long, text string")
    clean, leak = words(70, 20), words(71, 6) + ". " + words(51, 10) + " -- Tail, end.\n"
    docs = frame(spark, [clean, leak, None, (None, leak), (None, clean)])
    assert [r.text for r in deco.drop_contaminated(docs, bench).collect()].count(leak) == 0
    assert deco.drop_contaminated(docs, bench).count() == 3
    cut = deco.cut_contaminated(docs, bench)
    assert cut.columns == docs.columns
    assert {r.text for r in cut.collect()} == {clean, None, words(71, 6) + " -- Tail, end.\n"}


def test_odd_rows_and_empty_tables(spark):
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = frame(spark, odd_texts())
    assert deco.contamination(docs, bench).count() == docs.count()
    assert deco.contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert deco.contamination(docs.limit(0), bench).count() == 0


def test_own_columns_stay(spark):
    bench = spark.createDataFrame(ITEMS[:2], "item_id long, text string")
    names = ["_id", "_key", "_spans", "spans", "text_key", "same_id", "n_hit", "_row"]
    docs = spark.createDataFrame([(1, words(51, 12)), (2, "clean")], "doc_id long, text string").selectExpr("*", *[f"doc_id + {i} AS {n}" for i, n in enumerate(names)])
    cut = deco.cut_contaminated(docs, bench)
    assert cut.columns == docs.columns
    assert sorted(tuple(r)[2:] for r in cut.collect()) == sorted(tuple(r)[2:] for r in docs.collect())
    assert [tuple(r) for r in deco.drop_contaminated(docs, bench).collect()] == [tuple(r) for r in docs.where("doc_id = 2").collect()]


def test_large_benchmarks_store_no_words_of_clean_documents(spark):
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    clean = deco._hits(F.array(F.lit("a"), F.lit("b")), F.array(F.lit(1).cast("long"), F.lit(2).cast("long")), 2, None)
    assert [h.gram for h in bench.limit(1).select(clean.alias("hits")).first().hits] == [None]
