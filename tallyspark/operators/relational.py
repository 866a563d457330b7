"""Relational building blocks shared by the reports.

The operators prefer aggregation over windows wherever the semantics allow:
an aggregate is combined map-side before the shuffle, so a key that holds a
large share of all rows still costs one small partial row per task, while a
window would sort that whole key inside one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_ROWS = 250_000     # rows that a task groups by nearly unique keys, about 300 MB


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "occurrences") -> DataFrame:
    """Key values seen in two or more rows, with their row counts.

    Rows with a NULL in any key column are never reported.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (df.where(not_null)
              .groupBy(*keys)
              .agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) >= 2))


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Groups of rows identical in every column (NULL equals NULL) with 2+ copies."""
    return (df.groupBy(*df.columns)
              .agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) >= 2))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                   columns: list[str] | None = None) -> DataFrame:
    """Exactly one row per key: the greatest by ``order`` (lexicographic).

    Implemented as ``max(struct(order..., columns...))`` per key, which is a
    partial aggregate: no per-key sort, and skewed keys stay cheap.  Rows
    whose leading order value is NULL lose to any non-NULL value.  Give a
    total order (for instance end with a unique id) for a deterministic pick.
    """
    columns = columns or [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, order_names)],
                      *[F.col(c).alias(c) for c in columns])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in columns])


def in_even_parts(rows: DataFrame, key: str, most: int = PART_ROWS, count: int | None = None) -> DataFrame:
    """``rows`` in parts of about ``most`` rows, dealt by a key of many values; a small table stays as it is.

    Files with few distinct values are small, so a single one can hold millions of
    rows, and a task that groups them by nearly unique keys keeps them all in memory.
    ``count`` is the number of rows, if it is known already.
    """
    count = rows.count() if count is None else count
    return rows.repartition(-(-count // most), key) if count > most else rows


def union_by_position(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column position, keeping duplicates."""
    return reduce(lambda a, b: a.union(b), frames)


def stack_frames(frames: list[DataFrame], column_prefix: str = "c") -> DataFrame:
    """Append blocks by column position, widest block deciding the width.

    Each block's columns become ``c1..cN`` (cast to text, padded with NULLs),
    tagged with the block's index (1-based); duplicates are kept.  Row order
    within a block is not defined by a DataFrame, so callers that need it
    number rows from an ordering column afterwards.
    """
    width = max(len(f.columns) for f in frames)
    names = [f"{column_prefix}{i + 1}" for i in range(width)]
    parts = []
    for b, f in enumerate(frames, start=1):
        cols = [F.col(c).cast("string") for c in f.columns]
        cols += [F.lit(None).cast("string")] * (width - len(cols))
        parts.append(f.select(F.lit(b).alias("block"), *[c.alias(n) for c, n in zip(cols, names)]))
    return union_by_position(parts)
