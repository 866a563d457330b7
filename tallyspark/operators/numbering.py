"""Row numbers and ranks without funnelling the data, or one large key, through one task.

``row_number()`` over an unpartitioned window moves every row into a single
task.  Here the rows are range-partitioned and sorted on the ordering keys,
checkpointed once (so partition contents are fixed even if an executor is
lost and the stage recomputes), and each row's number is its position within
its partition plus the number of rows in all earlier partitions.  Only the
per-partition counts (one row per partition) are gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id packs the row position in the low 33 bits


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_number",
                start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order``.

    ``order`` should be a total order (unique keys) for a reproducible
    numbering.  ``partitions`` fixes the number of ranges; by default the
    session's shuffle partitions, coalesced by AQE for small inputs.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # Range partitioning samples the order keys, so each partition holds one
    # contiguous slice of the sorted order.  Without an explicit count AQE
    # may merge adjacent small ranges, which keeps the slices in order.
    ranged = (df.repartitionByRange(partitions, *order_cols) if partitions
              else df.repartitionByRange(*order_cols))
    placed = (ranged
                .sortWithinPartitions(*order_cols)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    with_part = placed.withColumn("_pid", F.shiftright(F.col("_mid"), _POSITION_BITS))
    counts = with_part.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_before"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _POSITION_BITS)
    # One row per partition: the offsets table is bounded by the partition count.
    numbered = with_part.join(F.broadcast(offsets), "_pid")
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.coalesce(F.col("_before"), F.lit(0)) + local + F.lit(start)).cast("bigint").alias(name))


def newest_first_ranks(df: DataFrame, keys: list[str], time: str, ranks: dict[str, str | None]) -> DataFrame:
    """Add dense ranks within ``keys``, newest ``time`` first and NULL last; rows of one time share a rank.

    ``ranks`` names each rank and, optionally, a boolean column whose true rows
    come before the others. NULL keys form a group like any other.

    Only the distinct times of a key are ranked, one day at a time; the days
    before it then add their number of times. So the largest group that a task
    sorts is a day of a key, however many rows the key has.
    """
    marks = sorted({mark for mark in ranks.values() if mark})
    moments = df.select(*keys, time, *marks).distinct()
    kinds = F.array(*[F.struct(F.lit(name).alias("_rank"), (F.col(mark) if mark else F.lit(True)).alias("_first"))
                      for name, mark in ranks.items()])
    group = [*keys, "_rank"]
    day = [*group, "_first", "_day"]
    placed = (moments.select("*", F.to_date(time).alias("_day"), F.inline(kinds))
                     .withColumn("_within", F.dense_rank().over(Window.partitionBy(*day).orderBy(F.col(time).desc()))))
    newer = Window.partitionBy(*group).orderBy(F.col("_first").desc(), F.col("_day").desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    days = (placed.groupBy(*day).agg(F.max("_within").alias("_times"))
                  .withColumn("_before", F.coalesce(F.sum("_times").over(newer), F.lit(0))))
    ranked = _matched(placed, days, day, ["_before"]).groupBy(*keys, time, *marks).agg(*[
        F.max(F.when(F.col("_rank") == name, F.col("_before") + F.col("_within"))).cast("int").alias(name) for name in ranks])
    return _matched(df, ranked, [*keys, time, *marks], list(ranks))


def _matched(left: DataFrame, right: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``left`` with ``values`` of the one row in ``right`` that has the same keys; NULL equals NULL."""
    named = right.select(*[F.col(k).alias(f"_right_{k}") for k in keys], *values)
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(named, same).select(*left.columns, *values)
