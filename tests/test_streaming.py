import datetime as dt
from decimal import Decimal

from tallyspark.plans import marketplace as m
from tallyspark.streaming import orders as S

ORDER_SCHEMA = ("company_id BIGINT, orderid BIGINT, totalspend DECIMAL(19,4), "
                "date_completed_localtime TIMESTAMP_NTZ, userid BIGINT")


def test_late_order_moves_user_to_earlier_cohort(spark, scratch):
    companies = spark.createDataFrame([(1, 1, True), (2, 2, True)], "id BIGINT, business_type INT, is_active BOOLEAN")
    first = [(1, 1, Decimal(1), dt.datetime(2021, 3, 5), 7), (1, 2, Decimal(1), dt.datetime(2021, 4, 5), 7),
             (1, 3, Decimal(1), dt.datetime(2021, 3, 9), 8), (2, 4, Decimal(1), dt.datetime(2021, 5, 1), 7),
             (1, 9, None, dt.datetime(2021, 3, 1), None)]                      # guest checkout
    late = [(1, 5, Decimal(1), dt.datetime(2021, 1, 20), 7),                   # earlier than user 7's cohort
            (1, 2, Decimal(1), dt.datetime(2021, 4, 5), 7)]                    # repeated order
    src, out, ckpt = scratch + "/src", scratch + "/months", scratch + "/ckpt"
    spark.createDataFrame(first, ORDER_SCHEMA).write.parquet(src + "/a")

    def run():
        stream = spark.readStream.schema(ORDER_SCHEMA).parquet(src + "/*")
        S.start_cohort_counts(stream, companies, out, ckpt).awaitTermination()

    run()
    spark.createDataFrame(late, ORDER_SCHEMA).write.parquet(src + "/b")
    run()
    run()
    got = sorted(tuple(r) for r in S.read_cohort_counts(spark, out).collect())
    batch = m.cohort_retention_by_vertical(companies, spark.createDataFrame(first + late, ORDER_SCHEMA))
    want = sorted(tuple(r) for r in batch.select("business_type", "cohort_start", "retention_month", "users")
                  .collect())
    assert got == want
    assert (1, dt.date(2021, 1, 1), 2, 1) in got


def test_cohort_counts_are_kept_as_signed_changes(spark, scratch):
    companies = spark.createDataFrame([(1, 1, True)], "id BIGINT, business_type INT, is_active BOOLEAN")
    months = [(7, 3), (8, 3), (7, 4), (7, 1), (7, 4), (8, 5), (7, 2), (9, 3)]       # (user, month), one batch each
    orders = [(1, number, Decimal(1), dt.datetime(2021, month, 5), user) for number, (user, month) in enumerate(months)]
    src, out, ckpt = scratch + "/src", scratch + "/cells", scratch + "/ckpt"
    for number, order in enumerate(orders):
        spark.createDataFrame([order], ORDER_SCHEMA).coalesce(1).write.parquet(f"{src}/{number}")
        stream = spark.readStream.schema(ORDER_SCHEMA).parquet(src + "/*")
        S.start_cohort_counts(stream, companies, out, ckpt, whole_every=5).awaitTermination()
    log = spark.read.parquet(out)
    assert set(log.columns) == {"business_type", "cohort_start", "retention_month", "change", "whole", "batch_id"}    # no users
    moved = {(r.cohort_start.month, r.retention_month): r.change for r in log.where("batch_id = 3").collect()}
    assert moved == {(3, 0): -1, (3, 1): -1, (1, 0): 1, (1, 2): 1, (1, 3): 1}
    want = m.cohort_retention_by_vertical(companies, spark.createDataFrame(orders, ORDER_SCHEMA))
    assert sorted(map(tuple, S.read_cohort_counts(spark, out).collect())) == sorted(
        map(tuple, want.select("business_type", "cohort_start", "retention_month", "users").collect()))


def test_changelog_with_whole_tables_keeps_newest_row_per_key(spark, scratch):
    src, out, ckpt = scratch + "/src", scratch + "/log", scratch + "/ckpt"
    rows = [(company, number, Decimal(number), dt.datetime(2021, month, 5), 7)
            for number, (company, month) in enumerate([(1, 1), (1, 1), (2, 1), (1, 2), (2, 1), (3, 3), (1, 1)])]
    for number, row in enumerate(rows):     # each arrival is a batch; every third writes a whole table
        spark.createDataFrame([row], ORDER_SCHEMA).coalesce(1).write.parquet(f"{src}/{number}")
        stream = spark.readStream.schema(ORDER_SCHEMA).parquet(src + "/*")
        S.start_monthly_spend(stream, out, ckpt, whole_every=3).awaitTermination()
    got = {(r.company_id, r.month_start.month): (r.orders, int(r.total_spend)) for r in S.read_monthly_spend(spark, out).collect()}
    assert got == {(1, 1): (3, 7), (2, 1): (2, 6), (1, 2): (1, 3), (3, 3): (1, 5)}
    assert spark.read.parquet(out).where("whole = 'true'").select("batch_id").distinct().count() == 2


def test_new_orders_keep_every_value_and_leave_out_repeats(spark, scratch):
    first = [(1, 2**60 + 1, Decimal("999999999999999.9999"), dt.datetime(2021, 3, 5, 1, 2, 3, 456789), 2**60 + 3),
             (None, 2**60 + 2, None, dt.datetime(9999, 12, 31), None), (2, 0, Decimal("-0.0001"), dt.datetime(1, 1, 1), 7),
             (3, None, Decimal(1), dt.datetime(2021, 1, 1), 7)]
    src, out, ckpt = scratch + "/src", scratch + "/table", scratch + "/ckpt"
    for arrival, rows in (("a", first + first[:2]), ("b", first + [(1, 5, Decimal(5), dt.datetime(2021, 1, 1), 8)])):
        spark.createDataFrame(rows, ORDER_SCHEMA).write.parquet(f"{src}/{arrival}")
        S.start_order_ingest(spark.readStream.schema(ORDER_SCHEMA).parquet(src + "/*"), out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert got.dtypes == spark.createDataFrame([], ORDER_SCHEMA).dtypes
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(first + [(1, 5, Decimal(5), dt.datetime(2021, 1, 1), 8)], key=repr)


def _many_orders(spark, path):
    """Three orders of each of 5,000 users in different months, each order twice."""
    spark.range(30_000).selectExpr(
        "1L AS company_id", "id % 15000 AS orderid", "1.5BD AS totalspend",
        "CAST(add_months(DATE'2021-01-01', int(id % 15000 / 5000)) AS TIMESTAMP_NTZ) AS date_completed_localtime",
        "id % 5000 AS userid").selectExpr("company_id", "orderid", "CAST(totalspend AS DECIMAL(19,4)) AS totalspend",
                                         "date_completed_localtime", "userid").write.parquet(path + "/a")
    return spark.readStream.schema(ORDER_SCHEMA).parquet(path + "/*")


def _state_rows(query):
    query.awaitTermination()
    return max(sum(x["numRowsTotal"] for x in p["stateOperators"]) for p in query.recentProgress)


def test_monthly_spend_keeps_order_ids_packed_in_the_state(spark, scratch):
    query = S.start_monthly_spend(_many_orders(spark, scratch + "/src"), scratch + "/log", scratch + "/ckpt")
    assert _state_rows(query) <= S.GROUPS
    assert sorted((r.month_start.month, r.orders, r.total_spend) for r in S.read_monthly_spend(spark, scratch + "/log").collect()) == [
        (month, 5000, Decimal(7500)) for month in (1, 2, 3)]


def test_cohort_counts_keep_users_packed_in_the_state(spark, scratch):
    companies = spark.createDataFrame([(1, 1, True)], "id BIGINT, business_type INT, is_active BOOLEAN")
    query = S.start_cohort_counts(_many_orders(spark, scratch + "/src"), companies, scratch + "/cells", scratch + "/ckpt")
    assert _state_rows(query) <= S.GROUPS
    assert sorted(map(tuple, S.read_cohort_counts(spark, scratch + "/cells").collect())) == [
        (1, dt.date(2021, 1, 1), month, 5000) for month in (0, 1, 2)]
