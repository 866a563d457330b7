"""Toxicity scores from a naive-Bayes-scaled linear classifier over character n-grams.

Which n-grams occur in a text is weighted by each n-gram's log-count ratio
between toxic and other training texts; a logistic regression over these scaled
features gives the score. Training uses a bounded sample of labelled documents,
scoring reads every text in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..sources.tables import read_table
from .rows import durable, free_name, map_texts, slices

ORDERS = (4, 5, 6)
BUCKET_BITS = 20
THRESHOLD = 0.7
# Everything but letters counts as a gap between words.
_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)).lower()
_STEP = 1 << 18


def ngram_buckets(texts: list[str | None], table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, n-gram bucket) pairs, sorted.

    Letters only, A-Z in lower case, with one blank around each word. ``table``
    maps buckets to feature numbers; n-grams of feature -1 are left out.
    """
    cleaned = [b" " + b" ".join((t or "").encode().translate(_LETTERS).split()) + b" " for t in texts]
    gap = b"\0" * max(ORDERS)
    joined = np.frombuffer(gap.join(cleaned) + gap, np.uint8)
    starts = np.cumsum([0] + [len(c) + len(gap) for c in cleaned[:-1]])
    found = []
    for at in range(0, len(joined), _STEP):
        part = joined[at:at + _STEP + max(ORDERS) - 1].astype(np.uint64)
        for order in ORDERS:
            if len(part) < order:
                continue
            code = np.zeros(len(part) - order + 1, np.uint64)
            for i in range(order):
                code |= part[i:len(part) - order + 1 + i] << np.uint64(8 * i)
            code *= np.uint64(0x9E3779B97F4A7C15)
            bucket = (code >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            if table is None:
                place = np.arange(len(bucket))
            else:
                bucket = table[bucket]
                place = np.flatnonzero(bucket >= 0)
                bucket = bucket[place].astype(np.int64)
            row = np.searchsorted(starts, place + at, side="right") - 1
            found.append(np.unique(row << BUCKET_BITS | bucket))
    pairs = np.unique(np.concatenate(found))
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def _features(docs: DataFrame, table: np.ndarray | None = None) -> DataFrame:
    """(label, features): the distinct n-gram features of each training text."""
    def piece(part: pa.RecordBatch) -> pa.RecordBatch:
        row, feature = ngram_buckets(part.column("text").to_pylist(), table)
        offsets = np.searchsorted(row, np.arange(part.num_rows + 1))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(feature, pa.int32()))
        return pa.RecordBatch.from_arrays([part.column("label"), lists], names=["label", "features"])
    return map_texts(docs, piece, "label int, features array<int>")


def training_rows(docs: DataFrame, labels: DataFrame, most_rows: int = 12_000) -> DataFrame:
    """(text, label) of labelled documents: all of them, or a random part of about ``most_rows``.

    Rows without a doc_id or a toxic label are no training rows; of repeated
    labels the higher one counts.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    share = min(1.0, most_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    # The drawn labels are bounded by most_rows, so they are safe to broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")


class ToxicityModel:
    """Weights per n-gram bucket; ``score`` adds them up for whole texts."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, intercept: float):
        self.buckets, self.weights, self.intercept = buckets, weights, intercept

    def table(self) -> np.ndarray:
        table = np.full(1 << BUCKET_BITS, -1, np.int32)
        table[self.buckets] = np.arange(len(self.buckets))
        return table

    def score(self, texts: list[str | None], table: np.ndarray) -> np.ndarray:
        row, feature = ngram_buckets(texts, table)
        margin = np.bincount(row, self.weights[feature], minlength=len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def train(rows: DataFrame, most_features: int = 5_000, least_texts: int = 3) -> ToxicityModel:
    """Fit the classifier on (text, label) rows.

    The n-grams that tell the classes apart best become features, at most
    ``most_features``, each seen in ``least_texts`` texts or more. With rows of
    one class only, or none, every text gets that class's share as its score.
    """
    rows = durable(rows)
    total = {r.label: r.n for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, other = total.get(1, 0), total.get(0, 0)
    flat = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), math.log((toxic + 0.5) / (other + 0.5)))
    if not toxic or not other:
        return flat
    counts = _features(rows).select("label", F.explode("features").alias("bucket")).groupBy("bucket").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= least_texts)
    ratio = F.log((F.col("toxic") + 1) / (toxic + 1)) - F.log((F.col("texts") - F.col("toxic") + 1) / (other + 1))
    chosen = counts.select("bucket", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt("texts")).alias("weight")) \
        .orderBy(F.desc("weight"), "bucket").limit(most_features).toPandas()
    if chosen.empty:
        return flat
    buckets, ratios = chosen["bucket"].to_numpy(np.int64), chosen["ratio"].to_numpy(float)
    model = ToxicityModel(buckets, ratios, 0.0)

    @F.udf(VectorUDT())
    def scaled(features):
        return Vectors.sparse(len(ratios), features, ratios[features])

    # Stored before the next Python step, so that no task needs two Python workers at once.
    found = durable(_features(rows, model.table()))
    # The sample is bounded, and each of the fit's many rounds costs a task per partition.
    found = found.select(F.col("label").cast("double").alias("label"), scaled("features").alias("features")).coalesce(8)
    fitted = LogisticRegression(maxIter=60, regParam=1e-4, standardization=False, aggregationDepth=2).fit(durable(found))
    return ToxicityModel(buckets, ratios * fitted.coefficients.toArray(), float(fitted.intercept))


def score_documents(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name`` between 0 and 1 (replaced if it exists); empty and NULL texts are scored too."""
    docs = docs.drop(name)

    def score(batches):
        table = model.table()
        for part in slices(batches):
            scores = pa.array(model.score(part.column("text").to_pylist(), table))
            yield pa.RecordBatch.from_arrays([*part.columns, scores], names=[*part.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; columns unchanged."""
    score = free_name(docs, "toxicity")
    return score_documents(docs, model, score).where(F.col(score) < threshold).drop(score)


def in_fold(parts: int, fold: int):
    """Whether a document belongs to a fold: crc32 of its id as text, modulo ``parts``. False without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == fold, F.lit(False))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out third are never learned from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train(training_rows(docs, labels.where(~in_fold(3, 1))))
    return score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", in_fold(3, 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
