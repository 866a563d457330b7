import datetime as dt

import pytest

from tallyspark.plans import compliance as P

from conftest import assert_matches_sql

EVENT_SCHEMA = ("event_log_id STRING, people_id STRING, event_definition_id STRING, event_name STRING, "
                "staff_id STRING, approved_by STRING, program_name STRING, actual_date TIMESTAMP_NTZ, "
                "expiration_date TIMESTAMP_NTZ, approved_date TIMESTAMP_NTZ, other_description STRING")
ROSTER_SCHEMA = ("client_people_id STRING, child STRING, cin STRING, program STRING, region STRING, "
                 "facility STRING, age INT, program_start DATE, program_end DATE")
PEOPLE_SCHEMA = ("people_id STRING, medicaid_number STRING, agency_id_no STRING, last_name STRING, "
                 "first_name STRING, middle_name STRING, staff_id STRING")


@pytest.mark.parametrize("job,sql,ordered", [
    (P.run_roster_in_scope, P.ROSTER_IN_SCOPE_SQL, False),
    (P.run_document_history, P.DOCUMENT_HISTORY_SQL, False),
    (P.run_eligibility_status, P.ELIGIBILITY_STATUS_SQL, False),
    (P.run_care_plan_status, P.CARE_PLAN_STATUS_SQL, False),
    (P.run_funds_management_status, P.FUNDS_MANAGEMENT_STATUS_SQL, False),
    (P.run_program_plan_status, P.PROGRAM_PLAN_STATUS_SQL, False),
    (P.run_life_plan_status, P.LIFE_PLAN_STATUS_SQL, False),
    (P.run_notice_and_intake_status, P.NOTICE_AND_INTAKE_STATUS_SQL, False),
    (P.run_compliance_status_counts, P.COMPLIANCE_STATUS_COUNTS_SQL, False),
    (P.run_overdue_worklist, P.OVERDUE_WORKLIST_SQL, False),
    (P.run_latest_document_per_definition, P.LATEST_DOCUMENT_PER_DEFINITION_SQL, False),
    (P.run_staff_document_counts, P.STAFF_DOCUMENT_COUNTS_SQL, False),
    (P.run_approval_lag_by_family, P.APPROVAL_LAG_BY_FAMILY_SQL, False),
    (P.run_approval_lag_by_staff, P.APPROVAL_LAG_BY_STAFF_SQL, False),
])
def test_against_sql(spark, sf001, odd, job, sql, ordered):
    for folder in (sf001, odd):
        assert_matches_sql(job(spark, folder), folder, sql, ordered)


def ts(y, m, d):
    return dt.datetime(y, m, d)


def _people(spark):
    return spark.createDataFrame([("s1", None, None, "Staff", "Sam", None, "S1")], PEOPLE_SCHEMA)


def _roster(spark, program="Shared Living - Staffed", end=dt.date(2099, 1, 1), who="c1"):
    return spark.createDataFrame([(who, "C, One", None, program, None, None, 30, dt.date(2019, 1, 1), end)],
                                 ROSTER_SCHEMA)


def care_plan(spark, expiry, approved=True):
    return (f"e{expiry}", "c1", "d", "Care Plan", "S1", "S1" if approved else None, None,
            ts(2020, 5, 1), expiry, None, None)


def test_care_plan_ladder(spark):
    as_of = dt.date(2021, 5, 12)
    cases = [(ts(2021, 5, 1), "Compliant < 6 Months"), (ts(2021, 10, 31), "Compliant < 6 Months"),
             (ts(2021, 11, 1), "Compliant"), (ts(2021, 3, 14), "Overdue < 60 Days"),
             (ts(2021, 3, 13), "Overdue")]
    for expiry, want in cases:
        ev = spark.createDataFrame([care_plan(spark, expiry)], EVENT_SCHEMA)
        got = P.care_plan_status(_roster(spark), ev, _people(spark), as_of).collect()
        assert [r.status for r in got] == [want], (expiry, want)
    ev = spark.createDataFrame([care_plan(spark, ts(2022, 1, 1), approved=False)], EVENT_SCHEMA)
    assert P.care_plan_status(_roster(spark), ev, _people(spark), as_of).collect()[0].status == "Incomplete"
    row = P.care_plan_status(_roster(spark, "Day Program"), ev, _people(spark), as_of).collect()[0]
    assert (row.status, row.staff, row.expiration) == ("N/A", "N/A", dt.date(2099, 1, 1))


def test_discharged_without_documents(spark):
    none = spark.createDataFrame([], EVENT_SCHEMA)
    roster = _roster(spark, "Work Readiness", end=dt.date(2021, 1, 31))
    prog = {r.family: r.status for r in P.program_plan_status(roster, none, _people(spark)).collect()}
    assert prog["Work Readiness"] == "N/A Discharged" and prog["Residence"] == "N/A"
    assert P.eligibility_status(roster, none, _people(spark)).collect()[0].status == "Missing"


def test_newer_plan_in_other_program_leaves_missing(spark):
    ev = spark.createDataFrame([
        ("a", "c1", "d", "Home Support Plan", "S1", "S1", "Home Support", ts(2021, 1, 1), None, None, None),
        ("b", "c1", "d", "Home Support Plan", "S1", "S1", "Home Support (Self-Directed)", ts(2021, 3, 1),
         None, None, None)], EVENT_SCHEMA)
    rows = P.program_plan_status(_roster(spark, "Home Support"), ev, _people(spark)).collect()
    assert {r.family: r.status for r in rows}["Home Support"] == "Missing"


def test_tied_eligibility_documents_fan_out(spark):
    ev = spark.createDataFrame([
        ("a", "c1", "d", "Eligibility Determination", "S1", "S1", None, ts(2021, 1, 1), None, None, None),
        ("b", "c1", "d", "Eligibility Determination", "X9", "S1", None, ts(2021, 1, 1), None, None, None)],
        EVENT_SCHEMA)
    rows = P.eligibility_status(_roster(spark), ev, _people(spark)).collect()
    assert sorted(r.staff for r in rows) == ["NO DATA", "Staff, Sam"]
    report = P.compliance_report(_roster(spark), ev, _people(spark)).collect()
    assert len(report) == 1 and len(report[0].eligibility) == 2


def test_compliance_report_publishes(spark, sf001, scratch):
    df = P.run_compliance_report(spark, sf001, scratch + "/report")
    assert df.count() == P.run_roster_in_scope(spark, sf001).count()
    assert df.where("eligibility IS NULL OR intake_packet IS NULL").count() == 0


def test_worklist_sorted(spark, sf001):
    rows = P.run_overdue_worklist(spark, sf001).collect()
    keys = [(-r.days_overdue, r.client_people_id, r.program, r.document) for r in rows]
    assert rows and keys == sorted(keys)


def test_expiry_outlook_matches_statuses(spark, sf001):
    from pyspark.sql import functions as F
    out = P.run_document_expiry_outlook(spark, sf001)
    rows = out.collect()
    assert rows and all(r.warned <= r.enrolments for r in rows)
    months = {r.expiry_month for r in rows}
    assert min(months) >= dt.date(2021, 7, 1) and max(months) <= dt.date(2022, 7, 1)
    care = P.run_care_plan_status(spark, sf001).where(
        (F.col("expiration") > F.lit(dt.date(2021, 7, 1))) & (F.col("expiration") <= F.lit(dt.date(2022, 7, 1))))
    want = care.select("client_people_id", "program", "program_start", "program_end").distinct().count()
    got = sum(r.enrolments for r in rows if r.document == "Care Plan")
    assert got >= want
