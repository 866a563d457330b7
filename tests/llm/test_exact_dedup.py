"""Exact duplicates against SQL, and the odd cases."""

from __future__ import annotations

import os

import pytest
from cases import frame, odd_texts, words
from conftest import assert_matches_sql

from tallyspark.llm import exact_dedup


@pytest.mark.parametrize("support", [0.3, 0.001])
def test_matches_sql(spark, sf001, support):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = exact_dedup.exact_duplicates(docs, support).drop("text_key", "keep_key")
    assert_matches_sql(found, sf001, exact_dedup.EXACT_DUPLICATES_SQL)


def test_odd_rows(spark):
    docs = frame(spark, odd_texts())
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == docs.count()
    groups = {}
    for row in found:
        groups.setdefault(row.text_sha256, []).append(row)
    assert all(sum(r.kept for r in rows) == 1 and {r.group_size for r in rows} == {len(rows)} for rows in groups.values())
    empty = next(rows for rows in groups.values() if any(r.doc_id == 1 for r in rows))
    assert {(r.doc_id, r.keep_id) for r in empty} == {(0, 2), (1, 2), (2, 2), (None, 2)}  # the longest original stays
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == len(groups)


def test_hot_text_and_empty_table(spark):
    docs = frame(spark, ["same text"] * 60 + [words(i, 5) for i in range(100)])
    assert exact_dedup.drop_exact_duplicates(docs).count() == 101
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0
