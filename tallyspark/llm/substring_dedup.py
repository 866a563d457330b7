"""Removal of passages that repeat word for word anywhere in the corpus.

A window of 35 words always contains one whole block of 18 when its document is
cut into blocks of 18. So:

1. the non-overlapping blocks of all documents are the anchors, and every
   rolling window of 18 words probes them: a block that no other place repeats
   clears all windows around it;
2. hits are extended: the 35-word windows around the blocks that are left are
   compared with each other as a whole. Those that occur twice or more, joined
   where they overlap, are the maximal exact repeats.

Both steps compare hashes that travel packed by hash range, a few bytes per
word of text, and are sorted within a range. The first step may keep a block too
many (32 bits of hash beside the range); the second decides by 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .rows import durable, slices, text_key

WINDOW = 35
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SLICE = 4 << 20
ROW_KEY = ["id_key", "text_key"]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word (runs without ASCII white space) of all texts, and where each text ends."""
    words = [(t or "").encode().split() for t in texts]
    ends = np.cumsum([len(w) for w in words])
    flat = pa.array([x for w in words for x in w], pa.binary()).dictionary_encode()
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, flat.dictionary.to_pylist()), np.uint64, len(flat.dictionary))
    return own[flat.indices.to_numpy()] if len(flat) else np.zeros(0, np.uint64), ends


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for every ``width`` consecutive words, by differences of one running sum."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(np.full(len(words), _STEP)))])
    found = (sums[width:] - sums[:-width]) * np.cumprod(np.full(len(sums) - width, _BACK))
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def _find_repeats(docs: DataFrame, width: int, choose: Callable, bytes_each: int) -> DataFrame:
    """Places whose ``width`` words start somewhere else too: (id_key, text_key, places).

    ``choose(batch, begins, counts)`` gives, as masks over the words of a batch,
    the places that probe and those that ask to be told.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = np.dtype("<u4" if bytes_each == 4 else "<u8")
    schema = "part int, slice long, hashes binary, asks binary, places binary, owners binary"

    def deal(batches):
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, most_bytes=_SLICE)):
            words, ends = word_hashes(batch.column("text").to_pylist())
            begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            whole = np.repeat(ends, ends - begins) - np.arange(len(words)) >= width
            probes, asks = choose(batch, begins, ends - begins)
            places = np.flatnonzero(probes & whole)
            hashes = window_hashes(words, width)[places]
            order = np.argsort(hashes, kind="stable")
            hashes, places = hashes[order], places[order].astype(np.int32)
            part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            # Two of equal hashes tell all that more would.
            keep = np.ones(len(hashes), bool)
            keep[2:] = (hashes[2:] != hashes[1:-1]) | (hashes[1:-1] != hashes[:-2])
            index = np.cumsum(keep) - 1
            asked = asks[places]
            cuts = np.searchsorted(part, np.arange(parts + 1))
            name = task << 32 | number
            rows = []
            for p in np.flatnonzero(np.diff(cuts)).tolist():
                a, b = cuts[p], cuts[p + 1]
                own = asked[a:b]
                rows.append((p, name, hashes[a:b][keep[a:b]].astype(kind).tobytes(),
                             (index[a:b][own] - index[a]).astype("<u4").tobytes(), places[a:b][own].tobytes(), None))
            owners = np.stack([begins, batch.column("id_key").to_numpy(), batch.column("text_key").to_numpy()])
            rows.append((-1 - (name % parts), name, None, None, None, owners.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()))],
                names=["part", "slice", "hashes", "asks", "places", "owners"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        if group["part"].iloc[0] < 0:
            return group[["slice", "places", "owners"]]
        own = [np.frombuffer(h, kind) for h in group["hashes"]]
        every = np.sort(np.concatenate(own))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        if not len(repeated):
            return pd.DataFrame({"slice": [], "places": [], "owners": []})
        found = []
        for hashes, asks, places in zip(own, group["asks"], group["places"]):
            asked = hashes[np.frombuffer(asks, "<u4")]
            at = np.minimum(np.searchsorted(repeated, asked), len(repeated) - 1)
            found.append(np.frombuffer(places, np.int32)[repeated[at] == asked].tobytes())
        return pd.DataFrame({"slice": group["slice"], "places": found, "owners": None})[[bool(f) for f in found]]

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        begins, ids, texts = np.frombuffer(group["owners"].dropna().iloc[0], np.int64).reshape(3, -1)
        places = np.sort(np.frombuffer(b"".join(group["places"].dropna()), np.int32)).astype(np.int64)
        row = np.searchsorted(begins, places, side="right") - 1
        rows, first = np.unique(row, return_index=True)
        lists = np.split((places - begins[row]).astype(np.int32), first[1:]) if len(rows) else []
        return pd.DataFrame({"id_key": ids[rows], "text_key": texts[rows], "places": pd.Series(lists, dtype=object)})

    return docs.mapInArrow(deal, schema).groupBy("part").applyInPandas(compare, "slice long, places binary, owners binary") \
        .groupBy("slice").applyInPandas(gather, "id_key long, text_key long, places array<int>").dropDuplicates(ROW_KEY)


def _covered(places, width: int, count: int) -> np.ndarray:
    """Mask of the words inside the windows that start at ``places``."""
    change = np.zeros(count + 1, np.int32)
    places = np.asarray(places, np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, np.minimum(places + width, count), -1)
    return np.cumsum(change[:-1]) > 0


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text) with id_key, text_key and ``places``: the starts of windows that occur again anywhere.

    ``places`` is NULL for documents without repeats, NULL and empty texts
    included. Repeated rows repeat each other's windows.
    """
    block = (window + 1) // 2
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id_key"), text_key().alias("text_key"))

    def anchors(batch, begins, counts):
        at = np.arange(counts.sum()) - np.repeat(begins, counts)
        return np.ones(len(at), bool), at % block == 0

    def around(batch, begins, counts):
        mask = np.zeros(counts.sum() + 1, np.int32)
        for begin, blocks in zip(begins.tolist(), batch.column("blocks").to_pylist()):
            starts = np.asarray(blocks, np.int64)
            np.add.at(mask, begin + np.maximum(starts - (window - block), 0), 1)
            np.add.at(mask, begin + starts + 1, -1)
        mask = np.cumsum(mask[:-1]) > 0
        return mask, mask

    blocks = durable(_find_repeats(texts, block, anchors, 4)).withColumnRenamed("places", "blocks")
    # Sorted, so that a task that runs again deals out the same slices.
    hit = texts.join(blocks, ROW_KEY).sortWithinPartitions(*ROW_KEY)
    return texts.join(_find_repeats(hit, window, around, 8), ROW_KEY, "left")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, text): every document without the words of repeated windows.

    All occurrences go, the first too. The words left are joined by one blank.
    One row out for each row in; a NULL text has no words.
    """
    found = repeated_windows(docs, window)

    def cut(batches):
        for part in slices(batches):
            counts, removed, texts = [], [], []
            for text, places in zip(part.column("text").to_pylist(), part.column("places").to_pylist()):
                words = (text or "").encode().split()
                counts.append(len(words))
                gone = _covered(places, window, len(words)) if places else np.zeros(len(words), bool)
                removed.append(int(gone.sum()))
                texts.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return found.select("doc_id", "text", "places").mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text string")


def run_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 35 or more repeated words are gone."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
