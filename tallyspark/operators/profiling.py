"""Column profiling: value counts, modes, exact and approximate medians,
means and equal-width histograms.

Everything starts from one long table of (column_name, value) pairs made by
``unpivot`` (an Expand, no shuffle).  Per-column statistics are then
computed from the distributed value counts, so a column is never gathered
into one task: an exact median is found by rank in ranges of the sorted
values, and the modes are the values whose count equals the column's
highest count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def long_values(df: DataFrame, columns: list[str], numeric: list[str] | None = None) -> DataFrame:
    """Unpivot to (column_name, value STRING, num DOUBLE); NULL values dropped.

    ``num`` is the value as a number for the ``numeric`` columns, else NULL.
    """
    numeric = set(numeric or [])
    pairs = [F.struct(F.lit(c).alias("column_name"),
                      F.col(c).cast("string").alias("value"),
                      (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"))
             for c in columns]
    return (df.select(F.explode(F.array(*pairs)).alias("_p"))
              .select("_p.column_name", "_p.value", "_p.num")
              .where(F.col("value").isNotNull()))


def value_counts(df: DataFrame, columns: list[str], numeric: list[str] | None = None) -> DataFrame:
    """(column_name, value, num, count) for every non-NULL value of each column."""
    return (long_values(df, columns, numeric)
            .groupBy("column_name", "value", "num")
            .agg(F.count(F.lit(1)).alias("count")))


def modes_from_counts(counts: DataFrame) -> DataFrame:
    """Rows of ``counts`` whose count equals the highest count of their column."""
    top = counts.groupBy("column_name").agg(F.max("count").alias("_top"))
    return (counts.join(top, "column_name")
                  .where(F.col("count") == F.col("_top"))
                  .drop("_top"))


def medians_from_counts(counts: DataFrame, q: float = 0.5) -> DataFrame:
    """(column_name, median): exact interpolated quantile per numeric column from its value counts.

    The values are sorted into ranges. The sizes of the ranges tell which of
    them hold the wanted ranks, and only those are searched, so a task sees
    one range of a column's values at a time.
    """
    checkpoint_root(counts.sparkSession)
    ranges = (counts.where(F.col("num").isNotNull()).select("column_name", "num", "count")
                    .repartitionByRange("column_name", "num")
                    .withColumn("_range", F.spark_partition_id()).checkpoint())
    column = Window.partitionBy("column_name")
    wanted = (F.sum("_n").over(column) - 1) * F.lit(q)
    sizes = (ranges.groupBy("column_name", "_range").agg(F.sum("count").alias("_n"))
                   .select("column_name", "_range", "_n", (F.sum("_n").over(column.orderBy("_range")) - F.col("_n")).alias("_before"),
                           wanted.alias("_at"))
                   .where((F.col("_before") <= F.ceil("_at")) & (F.col("_before") + F.col("_n") > F.floor("_at"))))
    # At most two ranges per column are left, so this side is tiny.
    upto = F.col("_before") + F.sum("count").over(Window.partitionBy("column_name", "_range").orderBy("num"))
    ranked = ranges.join(F.broadcast(sizes), ["column_name", "_range"]).withColumn("_upto", upto)

    def value_at(rank):
        return F.min(F.when(F.col("_upto") > rank, F.col("num")))

    share = F.first("_at") - F.floor(F.first("_at"))
    return (ranked.groupBy("column_name")
                  .agg(value_at(F.floor("_at")).alias("_low"), value_at(F.ceil("_at")).alias("_high"), share.alias("_share"))
                  .select("column_name", (F.col("_low") * (1 - F.col("_share")) + F.col("_high") * F.col("_share")).alias("median")))


def column_means(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, mean) with exact integer sums, one pass over ``df``."""
    aggs = []
    for c in columns:
        aggs += [F.sum(F.col(c).cast("decimal(38,6)")).alias(f"s_{c}"), F.count(c).alias(f"n_{c}")]
    row = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column_name"),
                      F.try_divide(F.col(f"s_{c}").cast("double"), F.col(f"n_{c}").cast("double")).alias("mean"))
             for c in columns]
    return row.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column_name", "_p.mean")


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """(column_name, n, approx_median) from mergeable quantile sketches, one pass."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"n_{c}"), F.percentile_approx(c, 0.5, accuracy).alias(f"m_{c}")]
    row = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n"),
                      F.col(f"m_{c}").cast("int").alias("approx_median")) for c in columns]
    return row.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column_name", "_p.n", "_p.approx_median")


def histograms(df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width histograms, empty bins included.

    For each column, NULLs are dropped; with lo/hi the min and max and k
    bins of width (hi - lo) / k, bin i covers [lo + (i-1)w, lo + iw) and the
    last bin also holds hi.  A constant column spans lo - 0.5 to lo + 0.5.
    One pass finds the limits (a single row), a second one counts the bins.
    """
    limits = df.agg(*[f(F.col(c).cast("double")).alias(f"{f.__name__}_{c}") for c in bins for f in (F.min, F.max)]).first()
    edges, placed = [], []
    for c, k in bins.items():
        lo, hi = limits[f"min_{c}"], limits[f"max_{c}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / k
        edges += [(c, i, lo + (i - 1) * width, lo + i * width) for i in range(1, k + 1)]
        number = F.least(F.floor((F.col(c).cast("double") - lo) / width) + 1, F.lit(k)).cast("int")
        placed.append(F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column_name"), number.alias("bin"))))
    all_bins = df.sparkSession.createDataFrame(edges, "column_name STRING, bin INT, lower DOUBLE, upper DOUBLE")
    pairs = F.array_compact(F.array(*placed)) if placed else F.array().cast("array<struct<column_name:string,bin:int>>")
    counted = df.select(F.explode(pairs).alias("_p")).groupBy("_p.column_name", "_p.bin").agg(F.count(F.lit(1)).alias("count"))
    return all_bins.join(counted, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def shape(df: DataFrame, columns: int | None = None) -> DataFrame:
    """One row: (rows, columns)."""
    n_cols = len(df.columns) if columns is None else columns
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(n_cols).cast("int").alias("columns"))


def ordered_counts(counts: DataFrame) -> DataFrame:
    """Value counts ordered by column, count descending, value."""
    return counts.orderBy("column_name", F.col("count").desc(), "value")
