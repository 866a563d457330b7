import datetime as dt

from pyspark.sql import functions as F

from tallyspark.functions import dates as D
from tallyspark.plans import marketplace as m
from tallyspark.sources.tables import read_table


def test_calendar_months_and_days(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 31), dt.date(2021, 2, 1)),
                                (dt.date(2021, 5, 12), dt.date(2021, 10, 31)),
                                (dt.date(2021, 5, 12), dt.date(2021, 3, 14))], "a DATE, b DATE")
    got = [tuple(r) for r in df.select(D.calendar_months("a", "b"), F.datediff("b", "a")).collect()]
    assert got == [(1, 1), (5, 172), (-2, -59)]


def test_quarter_labels(spark):
    df = spark.createDataFrame([("Q3 2020",), ("Q4 2014",), ("Q5 2020",), ("2020",), ("",), (None,)], "label STRING")
    year, quarter = D.quarter_label_parts("label")
    got = [tuple(r) for r in df.select(year, quarter).collect()]
    assert got == [(2020, 3), (2014, 4), (None, None), (None, None), (None, None), (None, None)]


def test_default_expiry_clamps_month_end(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 2, 29), None), (dt.datetime(2020, 1, 5), dt.datetime(2020, 3, 1))],
                               "s TIMESTAMP_NTZ, e TIMESTAMP_NTZ")
    assert [r[0] for r in df.select(D.default_expiry("s", "e")).collect()] == [dt.date(2021, 2, 28),
                                                                                dt.date(2020, 3, 1)]
    assert D.lookback_bound("2021-07-01") == dt.date(2020, 7, 1)
    assert D.lookback_bound("2021-01-15") == dt.date(2020, 1, 1)


def test_retention_unchanged_by_repartitioning(spark, sf001):
    companies = read_table(spark, sf001, "companies")
    orders = read_table(spark, sf001, "shop_orders")
    base = m.cohort_retention_by_vertical(companies, orders)
    moved = m.cohort_retention_by_vertical(companies.repartition(3), orders.repartition(11, "userid"))
    assert base.exceptAll(moved).count() == 0 and moved.exceptAll(base).count() == 0


def test_stack_frames_pads_and_tags(spark):
    from tallyspark.operators.relational import stack_frames
    a = spark.createDataFrame([("x", "y"), ("x", "y")], "p STRING, q STRING")
    b = spark.createDataFrame([("z", 1, "w")], "p STRING, n INT, r STRING")
    out = stack_frames([a, b])
    assert out.columns == ["block", "c1", "c2", "c3"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", "y", None), (1, "x", "y", None), (2, "z", "1", "w")]


def test_like_any(spark):
    from tallyspark.functions.text import like_any
    df = spark.createDataFrame([("Annual Plan",), ("semi-annual",), ("Other",), (None,)], "t STRING")
    got = [tuple(r) for r in df.select(like_any("t", ["%annual%"]), like_any("t", ["ann%", "oth%"], negate=True),
                                       like_any("t", ["%Annual%"], case_insensitive=False)).collect()]
    assert got == [(True, False, True), (True, True, False), (False, False, False), (None, None, None)]
