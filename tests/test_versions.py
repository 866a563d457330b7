"""Tables replaced in one step, and deliveries loaded by their control totals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyspark.plans import deliveries
from tallyspark.sources import versions


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_failed_write_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    with pytest.raises(FileNotFoundError):
        versions.read_published(spark, path)
    first = versions.publish(spark.range(5), path)
    assert rows(first) == [(i,) for i in range(5)]
    failing = spark.range(1000).select(F.when(F.col("id") < 999, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).alias("id"))
    with pytest.raises(PySparkException):
        versions.publish(failing, path)
    assert rows(versions.read_published(spark, path)) == [(i,) for i in range(5)]
    for _ in range(2):      # again, and from the table itself
        versions.publish(versions.read_published(spark, path).where("id <> 4"), path)
    assert rows(versions.read_published(spark, path)) == [(i,) for i in range(4)]
    assert rows(first) == [(i,) for i in range(5)]      # a reader that began earlier
    assert len(versions.superseded(spark, path)) == 3 and len(versions.superseded(spark, path, keep=2)) == 2


def test_parts_are_replaced_alone(spark, scratch):
    table = lambda *values: spark.createDataFrame(values, "kind string, n int")
    versions.publish(table(("a/b", 1), ("c", 2), (None, 3)), scratch, "kind")
    assert rows(versions.publish(table(("c", 5), ("d", 6)), scratch, "kind")) == sorted(
        [("a/b", 1), ("c", 5), ("d", 6), (None, 3)], key=str)
    written = versions.write_version(table(("c", 7), ("d", 8)), scratch, "kind")
    versions.publish_version(spark, scratch, written, {"d", "a/b"})     # a/b has no rows in this version
    assert rows(versions.read_published(spark, scratch)) == sorted([("c", 5), ("d", 8), (None, 3)], key=str)
    versions.publish_version(spark, scratch, written, {"c", "d", "__HIVE_DEFAULT_PARTITION__"})
    assert rows(versions.read_published(spark, scratch)) == [("c", 7), ("d", 8)]


def test_only_agreeing_months_are_published(spark, scratch):
    def deliver(name, *orders):     # made-up orders: (month, number, spend)
        values = [(1, n, spend and Decimal(spend), dt.datetime(2021, month, 3), 7, dt.date(2021, month, 1)) for month, n, spend in orders]
        table = spark.createDataFrame(values, deliveries.DELIVERY_SCHEMA)
        table.write.partitionBy("delivery").option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    def load(path, **totals):
        controls = {dt.date(2021, int(month[1:]), 1): (n, Decimal(spend)) for month, (n, spend) in totals.items()}
        found = deliveries.load_deliveries(spark, path, controls, f"{scratch}/orders")
        stored = versions.read_published(spark, f"{scratch}/orders")
        return [r.published for r in found.orderBy("month").collect()], rows(stored.select("orderid", "totalspend"))

    first = deliver("first", (1, 1, "2.5"), (1, 1, "2.5"), (2, 2, "1.0001"), (3, 3, None), (4, 4, "9"))
    want = [(1, Decimal("2.5")), (1, Decimal("2.5")), (3, None)]
    for _ in range(2):      # 2 disagrees in its spend, 4 has no totals
        assert load(first, m1=(2, "5"), m2=(1, "1"), m3=(1, "0")) == ([True, False, True], want)
    second = deliver("second", (1, 8, "5"), (2, 9, "1"))
    assert load(second, m1=(2, "5"), m2=(1, "1"), m5=(0, "0")) == ([False, True, True], [*want[:2], *want[2:], (9, Decimal(1))])
