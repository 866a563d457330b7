"""Exact de-duplication that splits off heavy hitters before the shuffle.

Texts are equal when they are identical without white space. Boilerplate can
make one text a large share of a corpus, so the digests are split in two:

* a Misra-Gries summary (``freqItems``) names every digest that holds more than
  ``support`` of the rows; their exact counts and winners fit in one small
  broadcast table (at most ``1 / support`` rows), and all their rows are
  decided where they are read, without a shuffle;
* the rest is grouped by digest with partial aggregation and joined back.

Only SQL expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .rows import ROW, durable, numbered, text_key, without_rows

WHITE_SPACE = " \t\n\v\f\r"

EXACT_DUPLICATES_SQL = r"""
WITH keyed AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER w = 1 AS kept,
       text_sha256
FROM keyed
WINDOW w AS (PARTITION BY text_sha256 ORDER BY points DESC, doc_id)
"""


def _winner() -> list[Column]:
    """Longest original text first, then smallest id (NULL last), then any one of repeated rows."""
    order = F.struct((-F.col("points")).alias("p"), F.col("doc_id").isNull().alias("n"), "doc_id", ROW, "text_key")
    return [F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")]


def exact_duplicates(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays: one row out for each row in.

    Columns: doc_id, keep_id (the document that stays), group_size, kept,
    text_sha256 (of the text without white space), text_key, keep_key.
    Of equal texts the one with the most code points stays, then the smallest
    doc_id. A NULL text counts as empty, and empty texts form a group like any
    other. A NULL doc_id loses every tie. Of fully repeated rows one is kept.
    """
    bare = F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, "")
    keys = numbered(docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("points"),
                                F.sha2(bare, 256).alias("text_sha256"), text_key().alias("text_key")))
    frequent = keys.stat.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")).distinct()
    heavy = durable(keys.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256").agg(*_winner())
                    .where("group_size > 1"))
    rest = keys.join(F.broadcast(heavy), "text_sha256", "left_anti")
    decided = keys.join(F.broadcast(heavy), "text_sha256").unionByName(
        rest.join(rest.groupBy("text_sha256").agg(*_winner()), "text_sha256"))
    return decided.select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                          (F.col(ROW) == F.col("first")[ROW]).alias("kept"), "text_sha256", "text_key",
                          F.col("first.text_key").alias("keep_key"))


def drop_exact_duplicates(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """``docs`` with one document of each group of equal texts, columns unchanged.

    Repeated rows (same doc_id and text) are one document and leave one row.
    """
    decided = durable(exact_duplicates(docs, support).where("group_size > 1"))
    itself = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("text_key") == F.col("keep_key"))
    rest = without_rows(docs, decided.where(~itself).distinct())
    repeated = decided.where(itself & ~F.col("kept"))
    return rest if repeated.isEmpty() else rest.dropDuplicates(["doc_id", "text"])


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, over the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents")).drop("text_key", "keep_key")
