"""Periods of days per key: merging them and finding the one that holds a day.

A period runs from its start to the day before its end. Starts are dates, so
however many periods a key has, no more than one per calendar day is left after
the first, map-side combined aggregate. The windows below see those only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_periods(periods: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Disjoint periods (keys, start, end) that cover the same days as ``periods``.

    Overlapping and adjoining periods become one. Periods without a day, or with
    a NULL bound, cover nothing. NULL keys form a group of their own.
    """
    longest = periods.where(F.col(start) < F.col(end)).groupBy(*keys, start).agg(F.max(end).alias(end))
    earlier = Window.partitionBy(*keys).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys).orderBy(start).rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col(start) > F.max(end).over(earlier), F.lit(True))
    return (longest.withColumn("_opens", opens)
                   .withColumn("_run", F.count_if("_opens").over(so_far))
                   .groupBy(*keys, "_run").agg(F.min(start).alias(start), F.max(end).alias(end))
                   .drop("_run"))


def mark_covered(rows: DataFrame, periods: DataFrame, keys: list[str], day: str, start: str, end: str, name: str) -> DataFrame:
    """``rows`` with ``name`` = whether a period of the row's keys holds its ``day``.

    ``periods`` must be disjoint per key (see ``merged_periods``), so no row is
    multiplied. Rows with a NULL key or day are not covered.
    """
    right = periods.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col(start).alias("_start"), F.col(end).alias("_end"))
    match = (F.col(day) >= F.col("_start")) & (F.col(day) < F.col("_end"))
    for key in keys:
        match &= F.col(key) == F.col(f"_key_{key}")
    return rows.join(right, match, "left").select(*[rows[c] for c in rows.columns], F.col("_start").isNotNull().alias(name))
