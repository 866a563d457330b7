"""Joins without a shuffle, lookups that skip row groups, and even slices of a database table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import marketplace
from tallyspark.sources import layout


def test_bucketed_tables_join_without_exchange(spark, sf001, scratch):
    companies, orders = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("companies", "shop_orders"))
    joined = marketplace.bucketed_orders(companies, orders, scratch, "bucket_test", buckets=4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)      # as with tables too large to broadcast
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        want = marketplace.unified_orders(companies, orders)
        assert joined.exceptAll(want).count() == want.exceptAll(joined).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for table in ("bucket_test_companies", "bucket_test_orders"):
            spark.sql(f"DROP TABLE {table}")


def rows_read(df) -> int:
    """Rows that the scan of a finished query took from the files."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.queryExecution().toRdd().count()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lookup_reads_few_row_groups(spark, scratch):
    lines = spark.range(200_000).select((F.col("id") % 1000).alias("day"), F.sha1(F.col("id").cast("string")).alias("invoice_id"))
    layout.write_sorted(lines, f"{scratch}/ledger", ["day"], {"invoice_id": 30_000})
    wanted = lines.where("day = 77").first().invoice_id
    found = layout.find_rows(spark, f"{scratch}/ledger", "invoice_id", wanted)
    assert [r.day for r in found.collect()] == [77]
    assert rows_read(found) <= 60_000           # one of eight files, or two if a filter errs
    assert rows_read(layout.find_rows(spark, f"{scratch}/ledger", "day", 77)) <= 30_000
