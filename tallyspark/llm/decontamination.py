"""Benchmark decontamination: find and remove passages of test items in documents.

The windows of ten consecutive words of every benchmark item form a hash set
that travels to the tasks inside the plan. Each task looks up the hash of every
window of its documents there; only hits leave the scan, and each one is
verified word for word before it counts. Only SQL expressions are used.

A benchmark is small, which ``most_windows`` checks. A larger one is not sent
to the tasks: the hashes of the documents' windows are then joined with it, and
only the documents that share a hash are read again to verify the words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .rows import ROW, durable, free_name, numbered, text_key, without_rows

# Words are runs of digits, letters and all characters beyond ASCII.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def word_array(text: Column) -> Column:
    """Words of a text, A-Z in lower case; NULL has none."""
    low = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(low, BREAK + "+"), "")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once per row."""
    return F.transform(F.array(value), use)[0]


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(width, hash, gram, items): every distinct window of the items' words, and the items that have it.

    An item of fewer words is one window; one without words has none. An item
    without an id still contaminates, but no list of items names it.
    """
    words = benchmark.select("item_id", word_array(F.col("text")).alias("words")).where(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(window))
    grams = words.select("item_id", width.alias("width"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - width + 1), lambda i: F.slice("words", i, width))).alias("gram"))
    return grams.groupBy("width", F.xxhash64(F.transform("gram", lambda w: F.xxhash64(w))).alias("hash"),
                         F.array_join("gram", " ").alias("gram")) \
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def _hits(words: Column, hashes: Column, width: int, known: list[int] | None) -> Column:
    """(at, width, hash, gram) of the windows of this width whose hash is known, or of all windows, then without words."""
    starts = F.when(F.size(hashes) >= width, F.sequence(F.lit(1), F.size(hashes) - width + 1)) \
        .otherwise(F.array().cast("array<int>"))

    def window_hash(i):
        return F.xxhash64(F.slice(hashes, i, width))

    if known is not None:
        starts = F.filter(starts, lambda i: window_hash(i).isin(known))
    return F.transform(starts, lambda i: F.struct(
        (i - 1).alias("at"), F.lit(width).alias("width"), window_hash(i).alias("hash"),
        (F.lit(None).cast("string") if known is None else F.array_join(F.slice(words, i, width), " ")).alias("gram")))


def _read_again(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates (doc_id, text_key, at, width, gram) whose words stand in their document."""
    candidates = durable(candidates)
    asked = candidates.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    texts = docs.select("doc_id", text_key().alias("text_key"), "text").join(
        asked, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))) \
        .select("id", "key", word_array(F.col("text")).alias("words")).dropDuplicates(["id", "key"])
    return candidates.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))).where(
        F.array_join(F.slice("words", F.col("at") + 1, F.col("width")), " ") == F.col("gram"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_windows: int = 200_000) -> DataFrame:
    """What each document shares with the benchmark: one row out for each row in.

    Columns: doc_id, text_key, n_words, n_hit (words inside any shared window),
    items (sorted ids, as text, of the items with shared windows), spans
    (array of (at, width), words counted from 0). NULL and empty texts have no
    words and are clean; repeated rows each get their own row.
    """
    grams = durable(benchmark_windows(benchmark, window))
    widths = {r.width: r.n for r in grams.groupBy("width").agg(F.countDistinct("hash").alias("n")).collect()}
    small = sum(widths.values()) <= most_windows
    known = {w: [r.hash for r in grams.where(F.col("width") == w).select("hash").distinct().collect()] if small else None
             for w in widths}
    empty = F.array().cast("array<struct<at:int,width:int,hash:bigint,gram:string>>")

    def found(words: Column) -> Column:
        hits = _let(F.transform(words, lambda w: F.xxhash64(w)),
                    lambda h: F.concat(empty, *[_hits(words, h, w, known[w]) for w in sorted(widths)]))
        return F.struct(F.size(words).cast("long").alias("n_words"), hits.alias("hits"))

    scan = docs.select("doc_id", text_key().alias("text_key"), _let(word_array(F.col("text")), found).alias("found"))
    scan = numbered(scan.select("doc_id", "text_key", "found.n_words", "found.hits"))
    hits = scan.select(ROW, "doc_id", "text_key", F.inline("hits"))
    verified = hits.join(grams, ["width", "hash", "gram"]) if small else _read_again(docs, hits.drop("gram").join(grams, ["width", "hash"]))
    spans = F.array_sort(F.collect_set(F.struct("at", "width")))
    shared = verified.groupBy(ROW).agg(spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))
    covered = F.aggregate("spans", state, lambda s, x: F.struct(
        F.greatest(s["end"], x["at"] + x["width"]).alias("end"),
        (s["covered"] + F.greatest(F.lit(0), x["at"] + x["width"] - F.greatest(s["end"], x["at"]))).alias("covered")))
    return scan.drop("hits").join(shared.withColumn("n_hit", covered["covered"].cast("long")), ROW, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that share any window with the benchmark; columns unchanged."""
    return without_rows(docs, contamination(docs, benchmark, window).where("n_hit > 0").select("doc_id", "text_key").distinct())


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with the shared words cut out of ``text``; clean texts and all other columns stay as they are."""
    key, shared = free_name(docs, "text_key"), free_name(docs, "spans")
    same_id = free_name(docs, "same_id")
    spans = contamination(docs, benchmark, window).where("n_hit > 0").select(
        F.col("doc_id").alias(same_id), F.col("text_key").alias(key), F.col("spans").alias(shared)).distinct()
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col(same_id)) & (F.xxhash64("text") == F.col(key)), "left")
    pieces = F.regexp_extract_all("text", F.lit(f"{BREAK}*{WORD}+"), F.lit(0))
    left = F.filter(pieces, lambda p, i: ~F.exists(shared, lambda s: (i >= s["at"]) & (i < s["at"] + s["width"])))
    cut = F.concat(F.array_join(left, ""), F.regexp_extract("text", f"{BREAK}*$", 0))
    return joined.withColumn("text", F.when(F.col(shared).isNull(), F.col("text")).otherwise(cut)).select(*docs.columns)


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the whole table hold passages of ``benchmark`` items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
