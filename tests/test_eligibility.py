"""Merged periods, revenue without a determination in force, and eligibility timelines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import assert_matches_sql

from tallyspark.operators.intervals import merged_periods
from tallyspark.plans import eligibility


def day(text: str | None) -> dt.date | None:
    return text and dt.date.fromisoformat(text)


def moment(text: str | None) -> dt.datetime | None:
    return text and dt.datetime.fromisoformat(text)


def test_periods_merge(spark):
    rows = [("a", "2020-01-01", "2020-02-01"), ("a", "2020-02-01", "2020-03-01"), ("a", "2020-01-10", "2020-01-20"),
            ("a", "2020-03-02", "2020-03-05"), ("a", "2020-03-02", "2020-03-03"), ("b", "2020-05-05", "2020-05-01"),
            ("b", None, "2020-05-01"), ("b", "2020-05-01", None), (None, "2020-01-01", "2020-01-02")]
    table = spark.createDataFrame([(k, day(a), day(b)) for k, a, b in rows], "k string, a date, b date")
    found = merged_periods(table, ["k"], "a", "b").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("a", day("2020-01-01"), day("2020-03-01")), ("a", day("2020-03-02"), day("2020-03-05")),
         (None, day("2020-01-01"), day("2020-01-02"))], key=str)


EVENTS = "people_id string, event_name string, actual_date timestamp_ntz, expiration_date timestamp_ntz"


def events(spark, rows):
    return spark.createDataFrame([(p, n, moment(a), moment(e)) for p, n, a, e in rows], EVENTS)


def test_lines_are_supported_once_and_not_on_the_day_of_expiry(spark, sf001):
    documents = events(spark, [
        ("p", "Eligibility Determination", "2019-01-01", "2019-02-01"), ("p", "Eligibility Determination", "2019-01-10", "2019-01-20"),
        ("p", "Eligibility Determination", "2020-03-01", None), ("p", "Care Plan", "2018-01-01", "2030-01-01"),
        (None, "Eligibility Determination", "2000-01-01", "2030-01-01")])
    columns = spark.read.parquet(f"{sf001}/journal_entries.parquet").schema
    def line(number, person, service, credit):
        known = {"invoice_id": "i", "people_id": person, "invoice_number": "b", "gl_code": "4010 ", "line_number": number,
                 "invoice_from_date": moment(service), "month_end": moment("2019-01-31"), "credit_amount": Decimal(credit)}
        return tuple(known.get(c) for c in columns.names)
    journal = spark.createDataFrame([
        line(1, "p", "2019-01-15", 10), line(1, "p", "2019-01-15", 10), line(2, "p", "2019-01-31", 20), line(3, "p", "2019-02-01", 40),
        line(4, "p", "2021-02-28", 1), line(5, "p", "2021-03-01", 2), line(6, None, "2019-01-15", 5)], columns)
    found = {(r.people_id, r.fy): tuple(r)[2:] for r in eligibility.unsupported_revenue(journal, documents).collect()}
    assert found == {("p", 2019): (3, 70, 1, 40), ("p", 2021): (2, 3, 1, 2), (None, 2019): (1, 5, 1, 5)}


def test_timeline_of_one_client(spark):
    roster = spark.createDataFrame(
        [("p", "Day Program", day("2020-01-01"), day("2099-01-01")), ("p", "Day Program", day("2020-01-01"), day("2099-01-01")),
         ("q", "Day Program", day("2021-06-30"), day("2021-07-05")), ("q", "Day Program", day("2021-07-01"), day("2021-07-05")),
         ("q", "Day Program", None, day("2021-07-05"))],
        "client_people_id string, program string, program_start date, program_end date")
    for name in ("child", "cin", "region", "facility", "age"):
        roster = roster.selectExpr("*", f"NULL AS {name}")
    documents = events(spark, [
        ("p", "Eligibility Determination", "2020-02-01", "2020-01-15"), ("p", "Eligibility Determination", "2020-03-01", "2020-04-01"),
        ("p", "Eligibility Determination", "2020-04-01", "2020-05-01"), ("p", "Eligibility Determination", None, "2021-05-01")])
    found = eligibility.eligibility_timeline(roster, documents).collect()
    assert sorted((r.client_people_id, r.status, str(r.from_date), str(r.to_date), r.days) for r in found) == [
        ("p", "Compliant", "2020-03-01", "2020-04-30", 61), ("p", "Missing", "2020-01-01", "2020-01-31", 31),
        ("p", "Overdue", "2020-02-01", "2020-02-29", 29), ("p", "Overdue", "2020-05-01", "2021-06-30", 426),
        ("q", "Missing", "2021-06-30", "2021-06-30", 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["unsupported_revenue", "eligibility_timeline"])
def test_whole_tables(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_matches_sql(getattr(eligibility, f"run_{name}")(spark, path), path, getattr(eligibility, f"{name.upper()}_SQL"))
