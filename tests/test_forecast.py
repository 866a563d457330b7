"""The forecast against what buyers did, and its independence from later orders."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from conftest import data_root
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyspark.plans.forecast import return_forecast

CUTOFF = dt.datetime(2021, 7, 1)


def auc(score: pd.Series, came: pd.Series) -> float:
    ranks, yes = score.rank()[came], int(came.sum())
    return (ranks.sum() - yes * (yes + 1) / 2) / (yes * (len(came) - yes))


def test_forecast_beats_the_latest_order(spark):
    orders = spark.read.parquet(os.path.join(data_root(), "sf0.1", "shop_orders.parquet"))
    known = orders.where("userid is not null")
    seen = known.groupBy("userid").agg(
        F.max(F.when(F.col("date_completed_localtime") < F.lit(CUTOFF), F.col("date_completed_localtime"))).alias("last"),
        F.max((F.col("date_completed_localtime") >= F.lit(CUTOFF)) & (F.col("date_completed_localtime") < "2021-10-01")).alias("came"))
    rows = return_forecast(orders).join(seen, "userid").toPandas()
    assert len(rows) == seen.where("last is not null").count() and rows["p_return"].between(0, 1).all()
    better = auc(rows["p_return"], rows["came"]) - auc(rows["last"], rows["came"])
    off = rows["p_return"].mean() - rows["came"].mean()
    assert better >= 0.01 and abs(off) <= 0.05, (better, off)


def test_later_orders_change_nothing(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    result = lambda df: {r.userid: round(r.p_return, 6) for r in return_forecast(df).collect()}
    assert result(orders) == result(orders.where(F.col("date_completed_localtime") < F.lit(CUTOFF)).union(orders.limit(500)))


def test_without_lessons(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").where("userid is not null")
    june = orders.where("date_completed_localtime >= '2021-06-01' and date_completed_localtime < '2021-07-01'")
    assert {(r.p_return, r.will_return) for r in return_forecast(june).collect()} == {(0.0, False)}
    assert return_forecast(orders.limit(0)).count() == 0


def test_forecast_after_an_observation_in_the_same_session(spark, sf001):
    orders, seen = spark.read.parquet(f"{sf001}/shop_orders.parquet"), Observation()
    assert orders.observe(seen, F.count(F.lit(1)).alias("rows")).count() == seen.get["rows"]
    rows = return_forecast(orders).collect()
    assert rows and all(0 < r.p_return < 1 for r in rows)
