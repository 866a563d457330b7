"""Tokens against direct encoding, and packings against their laws."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from cases import frame, odd_texts
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyspark.llm import packing
from tallyspark.llm.tokens import encoder, tokenizer_json

DIRECT = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def direct(text):
    return DIRECT.encode(text or "", add_special_tokens=False).ids + [1]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from(list("abHTWyI .,'\n\t́̊̈éİΣς3<|>!\xa0　日")), max_size=30), max_size=4))
def test_ids_equal_direct_encoding(texts):
    ids, ends = encoder(tokenizer_json()).encode(pa.array(texts, pa.string()))
    assert [x.tolist() for x in np.split(ids, ends[:-1])][:len(texts)] == [direct(t) for t in texts]


def test_ids_of_real_texts(spark, tiny):
    texts = [r.text for r in spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("text").collect()] + [
        "<|endoftext|> <|ENDOFTEXT|> x", None, ""]
    ids, ends = encoder(tokenizer_json()).encode(pa.array(texts).slice(1))
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [direct(t) for t in texts[1:]]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_takes_the_tightest(lengths):
    sequence, offset = packing.best_fit(np.array(lengths, np.int64), 20)
    room, expected = [], []
    for i in np.argsort(-np.array(lengths, np.int64), kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        before = min(fits) if fits else 20
        if fits:
            room.remove(before)
        room.append(before - lengths[i])
        expected.append(20 - before)
    assert sorted(expected) == sorted(offset.tolist())
    assert len(set(sequence.tolist())) == len(room)


def test_pieces_fill_sequences_without_gaps(spark):
    texts = odd_texts()
    rows = packing.pack(packing.token_pieces(frame(spark, texts), 64, with_ids=True), 64, group_rows=50).collect()
    by_sequence = {}
    for r in rows:
        assert len(r.ids) == r.length <= 64
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    for i, text in enumerate(texts):
        if not isinstance(text, tuple):
            own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
            assert [x for r in own for x in r.ids] == direct(text)
            assert [r.start for r in own] == [64 * k for k in range(len(own))]
    assert packing.pack_documents(frame(spark, texts).limit(0)).count() == 0
