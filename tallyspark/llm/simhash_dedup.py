"""Near-duplicates by SimHash fingerprints and Golay-code fuzzy hashing.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
three-word shingles. Two documents are linked when their fingerprints differ in
at most two bits. To find those pairs without comparing all of them:

* the fingerprint is cut into three segments; two flipped bits leave at least
  one segment untouched (pigeonhole);
* the following segment is read as a 23-bit word of the perfect binary Golay
  code and decoded to every codeword within distance four, six at most. Two
  words that differ in up to two bits always share one of those codewords;
* untouched segment and codeword index form a key, and pairs that share a key
  are verified on their real distance.

Equal fingerprints are folded into one first. Keys that many different
fingerprints share are not paired up: their fingerprints are linked through the
words at distance one instead (two fingerprints differ in at most two bits
exactly when such a word is common to both), which is linear in their number.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import components
from ..sources.tables import read_table
from .rows import durable, map_texts, text_key, without_rows

SEED = 42
MOST_BITS = 2
# (first bit, width) of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the binary (23, 12) Golay code.
GOLAY = 0b101011100011


def fingerprint(text: str | None, words_each: int = 3) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(words_each))) if len(words) >= words_each else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """(doc_id, text_key, bits): every document's fingerprint as a signed 64-bit number."""
    def piece(part: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t, words_each) for t in part.column("text").to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.array(found.view(np.int64))],
                                          names=["doc_id", "text_key", "bits"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", text_key().alias("text_key"), "text"), piece,
                     f"doc_id {kind}, text_key long, bits long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator polynomial; 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GOLAY << (bit - 11))
    return words


def golay_offsets() -> np.ndarray:
    """For each syndrome the error patterns of weight four or less, six per row (the lightest repeated if it is alone)."""
    table = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, np.int64)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in itertools.combinations(range(23), weight)], np.int64)
        for pattern, syndrome in zip(patterns, _syndromes(patterns)):
            table[syndrome, filled[syndrome]] = pattern
            filled[syndrome] += 1
    return np.where(table < 0, table[:, :1], table)


def fuzzy_keys(bits: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Keys of each fingerprint; any two within two bits share one."""
    parts = [((bits.view(np.uint64) >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        word = parts[(i + 1) % 3]
        index = (word[:, None] ^ offsets[_syndromes(word)]) >> 11
        keys.append((exact[:, None] << 14) | (index << 2) | i)
    return [np.unique(row) for row in np.concatenate(keys, axis=1)]


def near_links(prints: DataFrame, crowded: int = 64) -> DataFrame:
    """Links (a, b) between distinct fingerprints in ``prints`` (column bits) that connect all within two bits.

    ``crowded`` is the number of fingerprints on one key from which they are
    linked through their neighbours at distance one; both ways are exact.
    """
    offsets = golay_offsets()

    @F.pandas_udf("array<long>")
    def keys_of(bits: pd.Series) -> pd.Series:
        return pd.Series(fuzzy_keys(bits.to_numpy(np.int64), offsets))

    keyed = durable(prints.select("bits", F.explode(keys_of("bits")).alias("key")))
    shared = keyed.groupBy("key").count().where("count > 1")
    sized = durable(keyed.join(shared, "key"))
    few = sized.where(F.col("count") <= crowded)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS
    pairs = few.select("key", F.col("bits").alias("a")).join(few.select("key", F.col("bits").alias("b")), "key") \
        .where(F.col("a") < F.col("b")).where(near).select("a", "b").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    around = sized.where(F.col("count") > crowded).select("bits").distinct().select(
        "bits", F.explode(F.transform(flips, lambda flip: F.col("bits").bitwiseXOR(flip))).alias("word"))
    lowest = around.groupBy("word").agg(F.min("bits").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = around.join(lowest, "word").where("bits > b").select(F.col("bits").alias("a"), "b").distinct()
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked: (doc_id, text_key, bits, component_id), one row per row in.

    Texts are lower-cased (A-Z) and split at white space. A shorter text is one
    shingle; a text without words (empty or NULL) has fingerprint 0 and is
    linked like any other. component_id is the smallest doc_id reachable, NULL
    only if no document of the group has an id. Repeated rows share a group.
    """
    prints = durable(fingerprints(docs, words_each))
    distinct = durable(prints.groupBy("bits").agg(F.min("doc_id").alias("low")))
    grouped = durable(components(near_links(distinct)))
    named = distinct.join(grouped, distinct["bits"] == grouped["node"], "left").select(
        "bits", "low", F.coalesce("component", "bits").alias("component"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    return prints.join(named.join(lowest, "component").select("bits", "component_id"), "bits") \
        .select("doc_id", "text_key", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id; columns unchanged.

    A row without an id stays if its whole group has none.
    """
    grouped = near_duplicates(docs, words_each)
    return without_rows(docs, grouped.where("component_id is not null and not doc_id <=> component_id").distinct())


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
