"""Upserts, status reports and sources in cases that ordinary tables don't hold. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from test_compliance import EVENT_SCHEMA, ROSTER_SCHEMA, _people, _roster, ts

from tallyspark.plans import compliance, marketplace
from tallyspark.sources.csv import load_with_dictionary

ORDERS = "company_id LONG, orderid LONG, totalspend DECIMAL(19,4), date_completed_localtime TIMESTAMP_NTZ, userid LONG"


def order(company, number, month):
    return company, number, Decimal(5), dt.datetime(2020, month, 3), 1


def test_merge_after_an_empty_batch_reads_only_its_months(spark, scratch):
    companies = spark.createDataFrame([(1, 2, True)], "id LONG, business_type INT, is_active BOOLEAN")
    target = f"{scratch}/merged"
    batches = [[order(9, 1, 1)], [order(1, 2, 1), order(1, 3, 2)], [order(1, 4, 2)], [order(1, 4, 2)]]
    for batch in batches:
        found = marketplace.merge_into_table(target, spark.createDataFrame(batch, ORDERS), companies)
    assert sorted(r.orderid for r in found.collect()) == [2, 3, 4]
    months = marketplace._read_merged_months(spark, target).where(F.col("order_month").isin([dt.date(2020, 2, 1)]))
    assert all("order_month=2020-02-01" in r[0] for r in months.select(F.input_file_name()).distinct().collect())
    plan = months._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan or "PartitionFilters: [(order_month" in plan


def test_vertical_tables_without_matching_orders(spark, scratch):
    companies = spark.createDataFrame([(1, 2, True)], "id LONG, business_type INT, is_active BOOLEAN")
    built = marketplace.build_vertical_tables(companies, spark.createDataFrame([order(9, 1, 1)], ORDERS), f"{scratch}/verticals")
    assert built.columns == marketplace.UNIFIED_COLUMNS and built.count() == 0


def test_enrolments_that_differ_only_in_region_give_one_status(spark):
    rows = [("c1", "C, One", None, "Day Program", region, None, 30, dt.date(2019, 1, 1), dt.date(2099, 1, 1)) for region in "NS"]
    roster, none = spark.createDataFrame(rows, ROSTER_SCHEMA), spark.createDataFrame([], EVENT_SCHEMA)
    assert compliance.eligibility_status(roster, none, _people(spark)).count() == 1
    assert compliance.notice_and_intake_status(roster, none, _people(spark)).count() == 2


def test_outlook_has_person_plans_and_leaves_out_what_does_not_apply(spark):
    events = [("e1", "c1", "d", "Person Plan", "S1", "S1", None, ts(2020, 9, 10), None, None, "Annual"),
              ("e2", "c1", "d", "Care Plan", "S1", "S1", None, ts(2020, 9, 1), ts(2021, 10, 5), None, None)]
    logged = spark.createDataFrame(events, EVENT_SCHEMA)
    found = compliance.expiry_outlook(_roster(spark), logged, _people(spark), dt.date(2021, 7, 1)).collect()
    assert {(r.document, r.expiry_month, r.enrolments) for r in found} == {
        ("Person Plan", dt.date(2021, 9, 1), 1), ("Care Plan", dt.date(2021, 10, 1), 1)}
    found = compliance.expiry_outlook(_roster(spark, "Day Program"), logged, _people(spark), dt.date(2021, 7, 1)).collect()
    assert [r.document for r in found] == ["Person Plan"]


def test_dictionary_load_has_only_whole_numbers_and_text(spark, scratch):
    spark.createDataFrame([("1,1.50,2020-01-01,true",), ("2,2,2020-01-02,false",)], "value STRING").write.text(f"{scratch}/data")
    spark.createDataFrame([(f"{c} : x",) for c in "abcd"], "value STRING").coalesce(1).write.text(f"{scratch}/names")
    found = load_with_dictionary(spark, f"{scratch}/data", f"{scratch}/names")
    assert found.dtypes == [("a", "int"), ("b", "string"), ("c", "string"), ("d", "string")]
    assert {r.b for r in found.collect()} == {"1.50", "2"}
