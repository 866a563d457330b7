"""Eligibility of a care provider's clients over time, and the revenue billed without it.

An eligibility determination is in force from its date to the day before it
expires. Clients may hold several at once, so their periods are merged first;
both reports then look up days in disjoint periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, default_expiry
from ..operators.intervals import mark_covered, merged_periods
from ..sources.tables import read_table
from .compliance import DEFAULT_AS_OF, ENROLMENT, roster_in_scope
from .ledger import revenue_lines

DETERMINATION = "Eligibility Determination"


def determinations(events: DataFrame) -> DataFrame:
    """(people_id, from_date, until): each client's dated determinations; ``until`` is the day they expire."""
    return (events.where((F.col("event_name") == DETERMINATION) & F.col("people_id").isNotNull() & F.col("actual_date").isNotNull())
                  .select("people_id", F.to_date("actual_date").alias("from_date"),
                          default_expiry("actual_date", "expiration_date").alias("until")))


def unsupported_revenue(journal: DataFrame, events: DataFrame) -> DataFrame:
    """Revenue per client and fiscal year, and the part of it without an eligibility determination in force.

    Lines are added up per client and service day before they meet the
    determinations, so a client with very many lines costs no more than one
    with a line a day. Lines without a client are unsupported.
    """
    amount = -F.sum("gl_amount")
    days = revenue_lines(journal).groupBy("people_id", "fy", "service_date").agg(
        F.count(F.lit(1)).alias("lines"), amount.alias("revenue"))
    periods = merged_periods(determinations(events), ["people_id"], "from_date", "until")
    marked = mark_covered(days, periods, ["people_id"], "service_date", "from_date", "until", "supported")
    open_lines, open_revenue = (F.coalesce(F.sum(F.when(~F.col("supported"), F.col(c))), F.lit(0)) for c in ("lines", "revenue"))
    return marked.groupBy("people_id", "fy").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(31,4)").alias("revenue"),
        open_lines.cast("bigint").alias("unsupported_lines"), open_revenue.cast("decimal(31,4)").alias("unsupported_revenue"))


def client_timeline(events: DataFrame) -> DataFrame:
    """(people_id, status, from_date, until): each client's whole time as consecutive periods.

    'Missing' before the first determination, 'Compliant' while one is in
    force, 'Overdue' between and after them. The outermost bounds are NULL.
    """
    dated = determinations(events)
    first = dated.groupBy("people_id").agg(F.min("from_date").alias("first"))
    covered = merged_periods(dated, ["people_id"], "from_date", "until")
    following = F.lead("from_date").over(Window.partitionBy("people_id").orderBy("from_date"))

    def period(status: str, start: Column, end: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), start.alias("from_date"), end.alias("until"))

    # A determination that expires before it starts covers nothing, but the client was determined from then on.
    opening = first.join(covered.groupBy("people_id").agg(F.min("from_date").alias("cover")), "people_id", "left").select(
        "people_id", F.array(period("Missing", F.lit(None).cast("date"), F.col("first")),
                             period("Overdue", F.col("first"), F.col("cover"))).alias("parts"))
    rest = covered.withColumn("next", following).select(
        "people_id", F.array(period("Compliant", F.col("from_date"), F.col("until")),
                             period("Overdue", F.col("until"), F.col("next"))).alias("parts"))
    return (opening.unionByName(rest).select("people_id", F.inline("parts"))
                   .where(F.col("from_date").isNull() | F.col("until").isNull() | (F.col("from_date") < F.col("until"))))


def eligibility_timeline(roster: DataFrame, events: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each in-scope enrolment's days up to ``as_of`` as unbroken runs of one eligibility status."""
    last = F.least(F.col("program_end"), F.lit(as_date(as_of)))
    enrolments = (roster_in_scope(roster, as_of).select(*ENROLMENT).distinct()
                  .withColumn("_end", last).where(F.col("program_start") < F.col("_end")))
    timeline = client_timeline(events)
    overlaps = (F.coalesce(F.col("from_date") < F.col("_end"), F.lit(True))
                & F.coalesce(F.col("until") > F.col("program_start"), F.lit(True)))
    joined = enrolments.join(timeline, (F.col("client_people_id") == F.col("people_id")) & overlaps, "left")
    start, end = F.greatest("program_start", "from_date"), F.least("_end", "until")      # both ignore NULL
    return joined.select(*ENROLMENT, F.coalesce("status", F.lit("Missing")).alias("status"), start.alias("from_date"),
                         F.date_sub(end, 1).alias("to_date"), F.datediff(end, start).alias("days"))


def run_unsupported_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return unsupported_revenue(read_table(spark, folder, "journal_entries"), read_table(spark, folder, "event_log"))


def run_eligibility_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility_timeline(read_table(spark, folder, "client_roster"), read_table(spark, folder, "event_log"))


# ---------------------------------------------------------------- DuckDB statements the tests compare with

_DETERMINATIONS_SQL = """
determinations AS (
  SELECT people_id, actual_date::DATE AS plan_date,
         coalesce(expiration_date::DATE, (actual_date::DATE + INTERVAL 12 MONTH)::DATE) AS expiration
  FROM event_log WHERE event_name = 'Eligibility Determination' AND actual_date IS NOT NULL)"""

UNSUPPORTED_REVENUE_SQL = f"""
WITH {_DETERMINATIONS_SQL},
lines AS (
  SELECT DISTINCT invoice_id, people_id, invoice_number, line_number, gl_code, account_description, cost_center_code,
    cost_center_description, coalesce(debit_amount, 0) - coalesce(credit_amount, 0) AS amount, invoice_from_date::DATE AS day,
    year(invoice_from_date::DATE + INTERVAL 6 MONTH)::INT AS fy, year(month_end::DATE + INTERVAL 6 MONTH) AS fy_je, month_order, year
  FROM journal_entries
  WHERE rtrim(gl_code) IN ('4010', '4020', '4030', '4040', '4050', '4060', '4070') AND invoice_from_date::DATE >= DATE '2016-01-01'),
marked AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM determinations d
                        WHERE d.people_id = lines.people_id AND d.plan_date <= day AND d.expiration > day) AS unsupported
  FROM lines)
SELECT people_id, fy, count(*) AS lines, (-sum(amount))::DECIMAL(31,4) AS revenue, count(*) FILTER (unsupported) AS unsupported_lines,
       (-coalesce(sum(amount) FILTER (unsupported), 0))::DECIMAL(31,4) AS unsupported_revenue
FROM marked GROUP BY people_id, fy
"""

# Judges every single day of an enrolment, then joins equal neighbours.
ELIGIBILITY_TIMELINE_SQL = f"""
WITH {_DETERMINATIONS_SQL},
enrolments AS (
  SELECT DISTINCT client_people_id, program, program_start, program_end FROM client_roster
  WHERE program IN ('Home Support', 'Home Support (Self-Directed)', 'Day Program', 'Care Residence', 'Work Readiness',
                    'Shared Living - Staffed', 'Shared Living - Assisted')
    AND program_end >= DATE '2020-07-01' AND program_start IS NOT NULL),
days AS (
  SELECT *, unnest(generate_series(program_start, least(program_end, DATE '2021-07-01') - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day
  FROM enrolments),
judged AS (
  SELECT e.client_people_id, e.program, e.program_start, e.program_end, e.day,
         CASE WHEN coalesce(bool_or(d.expiration > e.day), false) THEN 'Compliant' WHEN count(d.plan_date) > 0 THEN 'Overdue'
              ELSE 'Missing' END AS status
  FROM days e LEFT JOIN determinations d ON d.people_id = e.client_people_id AND d.plan_date <= e.day GROUP BY ALL),
runs AS (
  SELECT *, date_diff('day', DATE '1900-01-01', day) - row_number() OVER (
    PARTITION BY client_people_id, program, program_start, program_end, status ORDER BY day) AS run FROM judged)
SELECT client_people_id, program, program_start, program_end, status, min(day) AS from_date, max(day) AS to_date, count(*)::INT AS days
FROM runs GROUP BY client_people_id, program, program_start, program_end, status, run
"""
