"""Which buyers will order again in the coming months, for retention campaigns.

The model learns from the past: for several earlier dates it sees what each buyer had
ordered by then, and whether an order followed in the next months. Orders are reduced
to one row per buyer and month first; all dates share these rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, calendar_months, lookback_bound, month_start
from ..operators.relational import in_even_parts
from ..session import checkpoint_root
from ..sources.tables import read_table

RECENT_MONTHS = 12


def buyer_months(orders: DataFrame, before: _dt.date) -> DataFrame:
    """(userid, month, orders, last): each buyer's months with orders before a date; repeated order rows count once.

    All months of a buyer are in one part, and parts don't grow with the table.
    """
    known = orders.where(F.col("userid").isNotNull() & (F.col("date_completed_localtime") < F.lit(_dt.datetime.combine(before, _dt.time()))))
    count = known.count()
    once = in_even_parts(known.select("orderid", "userid", "date_completed_localtime"), "orderid", count=count).distinct()
    return (in_even_parts(once, "userid", count=count)
                 .groupBy("userid", month_start("date_completed_localtime").alias("month"))
                 .agg(F.count(F.lit(1)).alias("orders"), F.to_date(F.max("date_completed_localtime")).alias("last")))


def buyer_features(months: DataFrame, dates: list[_dt.date], horizon: int) -> DataFrame:
    """What each buyer had ordered by each of ``dates`` (first days of months), and whether an order came within ``horizon`` months."""
    seen = months.withColumn("date", F.explode(F.array(*[F.lit(d) for d in dates])))
    ago = calendar_months("month", "date")        # 1: the month before the date
    past = seen.withColumn("ago", ago).where(F.col("ago") > -horizon)
    before = F.col("ago") > 0
    recent = [F.max(F.when(F.col("ago") == i, 1).otherwise(0)).alias(f"month_{i}") for i in range(1, RECENT_MONTHS + 1)]
    log = lambda column, name: F.log1p(column.cast("double")).alias(name)
    return past.groupBy("userid", "date").agg(
        F.max((~before).cast("double")).alias("label"), F.count_if(before).alias("active"), *recent,
        log(F.count_if(before), "months"), log(F.sum(F.when(before, F.col("orders"))), "orders"),
        log(F.max(F.when(before, F.col("ago"))), "since_first"),
        log(F.datediff("date", F.max(F.when(before, F.col("last")))), "since_last")).where("active > 0")


def return_forecast(orders: DataFrame, cutoff=_dt.date(2021, 7, 1), horizon: int = 3, lessons: int = 4) -> DataFrame:
    """(userid, p_return, will_return) for everyone who ordered before ``cutoff``, the first day of a month.

    Orders from the cutoff on are never read. The model learns from ``lessons``
    earlier dates, ``horizon`` months apart. Where all earlier buyers behaved
    alike, or there are none, their share of returns is everyone's probability.
    """
    cutoff = as_date(cutoff)
    checkpoint_root(orders.sparkSession)
    earlier = [lookback_bound(cutoff, horizon * i) for i in range(1, lessons + 1)]
    rows = buyer_features(buyer_months(orders, cutoff), [cutoff, *earlier], horizon).checkpoint()
    inputs = [c for c in rows.columns if c not in ("userid", "date", "label", "active")]
    past, now = rows.where(F.col("date") != F.lit(cutoff)), rows.where(F.col("date") == F.lit(cutoff))
    share, kinds = past.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2:
        scored = now.select("userid", F.lit(float(share or 0)).alias("p_return"))
    else:
        model = LogisticRegression(maxIter=50, regParam=1e-3).fit(VectorAssembler(inputCols=inputs, outputCol="features").transform(past))
        # The model itself can't go to the tasks: its training summary holds the session, which can't be sent once it has observed a query.
        odds = sum((F.col(c) * float(weight) for c, weight in zip(inputs, model.coefficients)), F.lit(float(model.intercept)))
        scored = now.select("userid", (1 / (1 + F.exp(-odds))).alias("p_return"))
    return scored.withColumn("will_return", F.col("p_return") > 0.5)


def run_buyer_return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return return_forecast(read_table(spark, folder, "shop_orders"))
