import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import forecast
from tallyspark.plans import marketplace as m
from tallyspark.sources.tables import read_table

from conftest import assert_matches_sql

ORDER_SCHEMA = ("company_id BIGINT, orderid BIGINT, totalspend DECIMAL(19,4), "
                "date_completed_localtime TIMESTAMP_NTZ, userid BIGINT")
COMPANY_SCHEMA = "id BIGINT, business_type INT, is_active BOOLEAN"


def ts(y, mo, d=1):
    return dt.datetime(y, mo, d, 12, 0)


@pytest.mark.parametrize("job,sql,ordered", [
    (m.run_cohort_retention, m.COHORT_RETENTION_SQL, True),
    (m.run_cohort_retention_by_vertical, m.COHORT_RETENTION_BY_VERTICAL_SQL, True),
    (m.run_duplicate_order_ids, m.DUPLICATE_ORDER_IDS_SQL, False),
    (m.run_company_order_summary, m.COMPANY_ORDER_SUMMARY_SQL, False),
    (m.run_monthly_spend_by_vertical, m.MONTHLY_SPEND_BY_VERTICAL_SQL, False),
    (m.run_user_first_purchase, m.USER_FIRST_PURCHASE_SQL, False),
    (m.run_cohort_revenue_retention, m.COHORT_REVENUE_RETENTION_SQL, False),
])
def test_against_sql(spark, sf001, odd, job, sql, ordered):
    for folder in (sf001, odd):
        assert_matches_sql(job(spark, folder), folder, sql, ordered)


def test_cohort_small_example(spark):
    companies = spark.createDataFrame([(1, 1, True), (2, 2, False)], COMPANY_SCHEMA)
    rows = [(1, 100 + u, Decimal("1.0000"), ts(2021, 1), u) for u in range(8)]
    rows += [(1, 200, Decimal("5.0000"), ts(2021, 3), 0),
             (1, 200, Decimal("5.0000"), ts(2021, 3), 0),   # repeated order row
             (2, 300, Decimal("5.0000"), ts(2020, 1), 0),   # other vertical
             (1, 400, None, ts(2021, 2), None)]             # guest checkout
    orders = spark.createDataFrame(rows, ORDER_SCHEMA)
    got = [tuple(r) for r in m.cohort_retention(companies, orders, 1).collect()]
    assert got == [("01-2021", dt.date(2021, 1, 1), 0, 8, 100),
                   ("01-2021", dt.date(2021, 1, 1), 2, 1, 13)]


def test_cohort_month_zero_is_100(spark, sf001):
    df = m.run_cohort_retention_by_vertical(spark, sf001)
    assert df.where("retention_month = 0 AND retention_pct <> 100").count() == 0


def test_duplicate_ids_ignore_null(spark):
    orders = spark.createDataFrame(
        [(1, i, None, ts(2021, 1), 1) for i in (1, 1, 2, None, None)], ORDER_SCHEMA)
    assert [tuple(r) for r in m.duplicate_order_ids(orders).collect()] == [(1, 2)]


def test_approx_cohort_users_within_tolerance(spark, sf001):
    exact = m.run_cohort_retention_by_vertical(spark, sf001).select(
        "business_type", "cohort_start", "retention_month", "users")
    approx = m.run_approx_cohort_users(spark, sf001)
    j = exact.join(approx, ["business_type", "cohort_start", "retention_month"], "full")
    assert j.count() == exact.count() == approx.count()
    bad = j.where(F.abs(F.col("users_approx") - F.col("users"))
                  > F.greatest(F.lit(2), F.col("users") * 0.05))
    assert bad.count() == 0
    assert approx.where("retention_month = 0 AND retention_pct_approx <> 100").count() == 0


def test_approx_spend_quantiles_rank(spark, sf001):
    got = {r.business_type: r for r in m.run_approx_spend_quantiles(spark, sf001).collect()}
    o = read_table(spark, sf001, "shop_orders").distinct()
    c = read_table(spark, sf001, "companies")
    j = m.unified_orders(c, o).where("totalspend IS NOT NULL")
    for bt, row in got.items():
        vals = sorted(r[0] for r in j.where(F.col("business_type").eqNullSafe(F.lit(bt)))
                      .select("totalspend").collect())
        n = len(vals)
        assert n == row.orders
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            import math
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_validate_orders(spark):
    companies = spark.createDataFrame([(1, 1, True)], COMPANY_SCHEMA)
    rows = [(1, 10, Decimal("1.0000"), ts(2021, 1), 5),
            (1, 10, Decimal("1.0000"), ts(2021, 1), 5),
            (1, 10, Decimal("1.0000"), ts(2021, 1), 5),
            (None, 11, None, ts(2021, 1), None),
            (9, 12, Decimal("-3.0000"), ts(2021, 1), 6)]
    got = sorted((r.orderid, tuple(r.reasons), r.valid)
                 for r in m.validate_orders(companies, spark.createDataFrame(rows, ORDER_SCHEMA)).collect())
    assert got == [(10, (), True), (10, ("repeat",), False), (10, ("repeat",), False),
                   (11, ("no_company", "no_spend", "no_user"), False),
                   (12, ("unknown_company",), False)]


def test_user_first_purchase_company_tie(spark):
    rows = [(None, 1, None, ts(2021, 1), 7), (5, 2, None, ts(2021, 1), 7),
            (3, 3, None, ts(2021, 1), 7), (1, 4, None, ts(2021, 2), 7),
            (None, 5, None, ts(2021, 1), 8)]
    got = {r.userid: r for r in m.user_first_purchase(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()}
    assert got[7].first_company_id == 3 and got[7].orders == 4 and got[7].active_months == 2
    assert got[8].first_company_id is None


def test_build_vertical_tables(spark, sf001, scratch):
    from conftest import assert_matches_sql as check
    path = scratch + "/unified"
    first = m.run_build_vertical_tables(spark, sf001, path)
    check(first, sf001, m.BUILD_VERTICAL_TABLES_SQL)
    n = first.count()
    m.build_vertical_tables(read_table(spark, sf001, "companies"), read_table(spark, sf001, "shop_orders"), path)
    unified = m.read_unified(spark, path)
    assert unified.count() == n
    parts = [m.read_vertical(spark, path, t) for t in (1, 2, 3)]
    nulls = unified.where("business_type IS NULL")
    total = parts[0].union(parts[1]).union(parts[2]).union(nulls)
    assert total.exceptAll(unified).count() == 0 and unified.exceptAll(total).count() == 0
    assert parts[0].count() == unified.where("business_type = 1").count()


def test_validated_orders_published(spark, sf001, scratch):
    out = m.run_validate_orders(spark, sf001, scratch + "/v")
    orders = read_table(spark, sf001, "shop_orders")
    assert out.count() == orders.count()
    assert out.drop("reasons", "valid").exceptAll(orders).count() == 0
    q = spark.read.parquet(scratch + "/v/quarantine")
    assert q.where("valid").count() == 0 and q.where("size(reasons) = 0").count() == 0
    repeats = out.where("array_contains(reasons, 'repeat')").count()
    assert repeats == orders.count() - orders.distinct().count()


def test_buyer_overlap_counts_each_buyer_once(spark):
    companies = spark.createDataFrame([(1, None), (2, 7), (3, 7)], "id long, business_type int")
    orders = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, 3), (2, 2), (2, 3), (2, 4), (3, 9), (3, None), (1, None), (8, 1)],
                                   "company_id long, userid long")
    assert [tuple(r) for r in m.company_buyer_overlap(companies, orders).collect()] == [(1, 2, None, 7, 2, 3, 3, 0.5)]


def test_tasks_dont_grow_with_the_order_table(spark):
    orders = spark.range(3_000_000).selectExpr("id % 50 as company_id", "id as orderid", "cast(1 as decimal(19,4)) as totalspend",
                                               "timestamp_ntz'2021-03-05 00:00:00' as date_completed_localtime", "id as userid")
    companies = spark.range(50).selectExpr("id", "1 as business_type", "true as is_active")
    for rows in (m._distinct_joined(companies, orders), forecast.buyer_months(orders, dt.date(2021, 7, 1))):
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 3_000_000 and max(sizes) < 300_000
