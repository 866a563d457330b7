"""Exact round trips of the coder and of whole stores."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from cases import frame, odd_texts
from hypothesis import given, settings
from hypothesis import strategies as st
from test_packing import direct

from tallyspark.llm import token_store as store


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 5000), st.integers(1, 49408), st.floats(0.01, 3), st.integers(0, 2**31))
def test_round_trip(n, kinds, skew, seed):
    rng = np.random.default_rng(seed)
    ids = (kinds * rng.random(n) ** (1 / skew)).astype(np.int64)
    ids[n // 2:] = ids[:n - n // 2]
    assert (store.decode_frame(store.encode_frame(ids)) == ids).all()


def test_parts(monkeypatch):
    """Long documents are cut into parts, and so are those with more different ids than an order-0 table holds."""
    many = np.random.default_rng(2).permutation(150_000)
    assert (store.decode_frame(store.encode_frame(many)) == many).all()
    monkeypatch.setattr(store, "PART", 3000)
    few = many % 700
    assert (store.decode_frame(store.encode_frame(few)) == few).all()
    assert len(store.decode_frame(store.encode_frame(few[:0]))) == 0


def test_predictable_ids_shrink_and_damage_shows():
    ids = np.tile(np.random.default_rng(1).integers(0, 40000, 50), 400)
    data = store.encode_frame(ids)
    assert len(data) < 0.35 * len(ids)
    with pytest.raises((ValueError, IndexError)):
        store.decode_frame(data[:-60] + bytes(40) + data[-20:])


def test_store_round_trip(spark, scratch):
    texts = odd_texts()
    store.write_token_store(frame(spark, texts), f"{scratch}/store")
    rows = sorted(store.read_token_store(spark, f"{scratch}/store", with_ids=True).collect(), key=lambda r: r.start)
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    assert [r.doc_id for r in rows] == sorted((p[0] for p in pairs), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    assert sorted(map(tuple, (r.token_ids for r in rows))) == sorted(tuple(direct(t)) for _, t in pairs)
    assert all(zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)
    store.write_token_store(frame(spark, texts).limit(0), f"{scratch}/empty")
    assert store.read_token_store(spark, f"{scratch}/empty").count() == 0
