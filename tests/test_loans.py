import datetime as dt
from decimal import Decimal

import pytest

from tallyspark.plans import loans as L

from conftest import assert_matches_sql

LOAN_SCHEMA = ("school_id STRING, original_loan_amount DECIMAL(19,4), interest_rate DECIMAL(9,6), "
               "loan_origination_date DATE")
SCHOOL_SCHEMA = "school_id STRING, sector STRING, payment_plan_enabled BOOLEAN, last_sales_cycle DATE"


@pytest.mark.parametrize("job,sql,ordered", [
    (L.run_quarterly_loan_volume, L.QUARTERLY_LOAN_VOLUME_SQL, False),
    (L.run_sector_loan_summary, L.SECTOR_LOAN_SUMMARY_SQL, True),
    (L.run_school_sales_targets, L.SCHOOL_SALES_TARGETS_SQL, True),
    (L.run_school_quarter_volume, L.SCHOOL_QUARTER_VOLUME_SQL, False),
    (L.run_sector_volume_by_year, L.SECTOR_VOLUME_BY_YEAR_SQL, False),
    (L.run_unmatched_loan_schools, L.UNMATCHED_LOAN_SCHOOLS_SQL, False),
])
def test_against_sql(spark, sf001, odd, job, sql, ordered):
    for folder in (sf001, odd):
        df = job(spark, folder)
        if ordered:
            df = df.orderBy("position") if "position" in df.columns else df
        assert_matches_sql(df, folder, sql, ordered)


def test_weighted_rate_null_rate(spark):
    loans = spark.createDataFrame([("a", Decimal(100), Decimal("0.10"), dt.date(2021, 1, 1)),
                                   ("a", Decimal(100), None, dt.date(2021, 1, 1)),
                                   ("a", None, Decimal("0.5"), dt.date(2021, 1, 1))], LOAN_SCHEMA)
    schools = spark.createDataFrame([("a", "x", False, None)], SCHOOL_SCHEMA)
    row = L.sector_summary(loans, schools).collect()[0]
    assert row.volume == Decimal("200.0000") and abs(row.weighted_rate - 0.05) < 1e-12


def test_empty_quarter_and_bad_label(spark):
    loans = spark.createDataFrame([("a", Decimal(5), None, dt.date(2020, 8, 1))], LOAN_SCHEMA)
    labels = spark.createDataFrame([("Q3 2020",), ("Q1 2020",), ("junk",)], "label STRING")
    got = {r.label: (r.year, r.quarter, r.volume) for r in L.quarterly_volume(loans, labels).collect()}
    assert got == {"Q3 2020": (2020, 3, Decimal("5.0000")), "Q1 2020": (2020, 1, Decimal("0.0000")),
                   "junk": (None, None, Decimal("0.0000"))}


def test_sales_target_boundaries(spark):
    schools = spark.createDataFrame([
        ("exact", "x", False, dt.date(2020, 7, 1)),     # exactly a year before: excluded
        ("nulls", "x", False, None),                    # never visited: excluded
        ("old", "x", False, dt.date(2019, 1, 1)),
        ("plan", "x", True, dt.date(2019, 1, 1)),
        ("older", "x", False, dt.date(2018, 1, 1))], SCHOOL_SCHEMA)
    loans = spark.createDataFrame([
        (s, Decimal(10), None, dt.date(2021, 7, 1)) for s in ("exact", "nulls", "old", "plan")]
        + [("older", None, None, dt.date(2020, 7, 1)), ("old", Decimal(1), None, dt.date(2020, 6, 30))],
        LOAN_SCHEMA)
    got = [tuple(r) for r in L.sales_targets(loans, schools).orderBy("position").collect()]
    assert got == [(1, "old", dt.date(2019, 1, 1), Decimal("10.0000")),
                   (2, "older", dt.date(2018, 1, 1), None)]


def test_loan_report_publishes_sections(spark, sf001, scratch):
    df = L.run_loan_report(spark, sf001, scratch + "/report")
    counts = {r.section: r["count"] for r in df.groupBy("section").count().collect()}
    assert counts["quarter_volumes"] == 11
    assert set(counts) == {"quarter_volumes", "sector_summary", "sales_targets"}
    assert df.where("run_date IS NULL OR source IS NULL").count() == 0
