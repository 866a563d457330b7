"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from cases import frame, odd_texts, words

from tallyspark.llm import simhash_dedup as near


def plain_fingerprint(text):
    """Bit by bit, as the definition reads."""
    parts = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(
        {c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    shingles = [" ".join(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over all pairs within two bits."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_codewords_are_shared_within_two_bits():
    offsets = near.golay_offsets()
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    b = a ^ (np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64))
    keys = [near.fuzzy_keys(x.view(np.int64), offsets) for x in (a, b)]
    assert all(len(np.intersect1d(p, q)) for p, q in zip(*keys))


@pytest.mark.parametrize("crowded", [64, 1])
def test_matches_all_pairs(spark, crowded, monkeypatch):
    rng = random.Random(5)
    base = [words(i, 60) for i in range(12)]
    texts = []
    for t in base * 6:
        parts = t.split()
        for _ in range(rng.randint(0, 2)):
            parts[rng.randrange(len(parts))] = "edit"
        texts.append(" ".join(parts))
    texts += [t for t in odd_texts() if not isinstance(t, tuple)]
    whole = near.near_links
    monkeypatch.setattr(near, "near_links", lambda prints: whole(prints, crowded))
    found = near.near_duplicates(frame(spark, texts)).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.bits % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_groups(prints)
    left = near.drop_near_duplicates(frame(spark, texts))
    assert {r.doc_id for r in left.collect()} == set(plain_groups(prints).values())


def test_odd_rows(spark):
    docs = frame(spark, odd_texts())
    assert near.near_duplicates(docs).count() == docs.count()
    assert near.drop_near_duplicates(docs).columns == docs.columns
    assert near.drop_near_duplicates(docs.limit(0)).count() == 0
