"""Fill-in-the-middle texts: exact cuts and an exact way back."""

from __future__ import annotations

import hashlib

from cases import frame, odd_texts, words
from hypothesis import given
from hypothesis import strategies as st

from tallyspark.llm import fill_in_middle as fim


@given(st.lists(st.integers(0, 50), max_size=200), st.integers(2, 9))
def test_every_rank_is_found(lengths, stride):
    index = fim.SkipList(lengths, stride)
    assert [index.place(rank) for rank in range(len(lengths) + 1)] == [sum(lengths[:rank]) for rank in range(len(lengths) + 1)]


@given(st.text("ab\n\r<PSM>é\U0001f600", max_size=60), st.integers(0, 10**6))
def test_cuts_stand_at_line_ends(text, key):
    output, n, form, prefix, middle = fim.rearranged(text, f"7:{key}")
    lines = [line + "\n" for line in text.split("\n")[:-1]] + [text.split("\n")[-1]] * (text.split("\n")[-1] != "")
    assert n == len(lines)
    if not text or any(mark in text for mark in fim.MARKS):
        assert (output, form, prefix, middle) == (text, "plain", None, None)
        return
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    low, high = sorted(int(digest[at:at + 8], 16) % (n + 1) for at in (0, 8))
    parts = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    assert (prefix, middle) == (len(parts[0]), len(parts[1]))
    assert output == {"psm": "<P>{0}<S>{2}<M>{1}", "spm": "<S>{2}<P>{0}<M>{1}"}[form].format(*parts)


def test_texts_come_back(spark):
    texts = [*odd_texts(), "holds <S> itself\n" * 3, "<", "<\n<\nP>\nS>", "\n" * 5000, *(words(i, 30).replace(" e", "\ne") for i in range(60))]
    docs = frame(spark, texts)
    rows = fim.fill_in_middle(docs).withColumn("back", fim.restored()).collect()
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    assert sorted(((r.doc_id, r.back) for r in rows), key=str) == sorted(((i, t or "") for i, t in pairs), key=str)
    assert {r.form for r in rows} == {"psm", "spm", "plain"}
    assert {r.form for r in fim.fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert {r.form for r in fim.fill_in_middle(docs, suffix_first=0).collect()} == {"psm", "plain"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_job_covers_whole_table(spark, odd):
    rows = fim.run_fill_in_middle(spark, odd)
    assert [(f.name, f.dataType.simpleString()) for f in rows.schema] == [
        ("doc_id", "bigint"), ("n", "bigint"), ("form", "string"), ("prefix_chars", "bigint"), ("middle_chars", "bigint"),
        ("output_sha256", "string"), ("restored_sha256", "string")]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert all(r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in rows.collect())
