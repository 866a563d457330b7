"""Repeated passages against a dictionary of all windows."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from cases import frame, odd_texts, words

from tallyspark.llm import substring_dedup as sub


def plain(texts, window):
    split = [[w for w in (t or "").translate({c: " " for c in range(9, 14)}).split(" ") if w] for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("window", [35, 6])
def test_matches_plain_search(spark, window):
    shared = words(7, 90).split()
    texts = [t for t in odd_texts() if not isinstance(t, tuple)]
    texts += [words(100 + i, 11 * i) + " " + " ".join(shared[i:i + 28 + i]) + " " + words(200 + i, 5) for i in range(16)]
    texts += [words(300, 40) + " x " + words(300, 40), "tick tock " * 40]
    found = sorted(sub.remove_repeats(frame(spark, texts), window).collect())
    assert [tuple(r)[1:] for r in found] == plain(texts, window)


def test_matches_plain_search_on_documents(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet")).orderBy("doc_id")
    found = sorted(sub.remove_repeats(docs).collect())
    assert [tuple(r)[1:] for r in found] == plain([r.text for r in docs.collect()], 35)


def test_odd_rows(spark):
    docs = frame(spark, odd_texts())
    assert sub.remove_repeats(docs).count() == docs.count()
    assert sub.remove_repeats(docs.limit(0)).count() == 0
