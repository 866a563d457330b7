"""Student-loan book reports: quarter volumes, sector summary, sales targets.

Inputs are ``loans (school_id, original_loan_amount, interest_rate,
loan_origination_date)`` and ``schools (school_id, sector,
payment_plan_enabled, last_sales_cycle)``.  Loans are strongly skewed by
school, so every report that joins to schools first reduces loans to one
row per school (or school and period) with a partial aggregate; the join
then sees one row per school instead of every loan of the largest one.

An amount-weighted rate is sum(amount * rate) / sum(amount): a loan with
no rate still adds its amount to the denominator, and a loan without an
amount takes part in neither sum.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, quarter_label_parts, shift_years
from ..functions.money import safe_ratio
from ..operators.numbering import number_rows
from ..sources.sinks import write_report
from ..sources.tables import read_table
from ..session import scratch_path

AMOUNT = "original_loan_amount"
RATE = "interest_rate"
ORIGINATED = "loan_origination_date"

# Quarters requested by the standard report: Q4 2014, then Q1 2019 to Q2 2021.
DEFAULT_QUARTERS = ["Q4 2014", "Q1 2019", "Q2 2019", "Q3 2019", "Q4 2019", "Q1 2020",
                    "Q2 2020", "Q3 2020", "Q4 2020", "Q1 2021", "Q2 2021"]

DEFAULT_AS_OF = _dt.date(2021, 7, 1)


def _loan_sums(loans: DataFrame, keys: list) -> DataFrame:
    """Loans reduced to (keys..., loans, volume, weighted numerator)."""
    return loans.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(AMOUNT).alias("volume"),
        F.sum(F.col(AMOUNT) * F.col(RATE)).alias("rate_num"))


def _rate(num: str = "rate_num", den: str = "volume"):
    return safe_ratio(F.col(num), F.col(den)).alias("weighted_rate")


def quarterly_volume(loans: DataFrame, labels: DataFrame) -> DataFrame:
    """Amount originated per requested quarter label; 0 for an empty quarter.

    ``labels`` has one string column ``label``.  Loans are summed per
    calendar quarter once (a tiny result) and the labels are joined to it.
    """
    per_quarter = (loans.where(F.col(ORIGINATED).isNotNull() & F.col(AMOUNT).isNotNull())
                        .groupBy(F.year(ORIGINATED).alias("year"), F.quarter(ORIGINATED).alias("quarter"))
                        .agg(F.sum(AMOUNT).alias("volume")))
    year, quarter = quarter_label_parts("label")
    wanted = labels.select("label").distinct().select(
        "label", year.alias("year"), quarter.alias("quarter"))
    joined = wanted.join(per_quarter, ["year", "quarter"], "left")
    return joined.select("label", F.col("year").cast("int"), F.col("quarter").cast("int"),
                         F.coalesce(F.col("volume"), F.lit(0)).cast("decimal(29,4)").alias("volume"))


def sector_summary(loans: DataFrame, schools: DataFrame) -> DataFrame:
    """Volume and weighted rate per sector (NULL sector kept), largest first."""
    per_school = _loan_sums(loans, ["school_id"])
    joined = per_school.join(schools.select("school_id", "sector"), "school_id")
    agg = joined.groupBy("sector").agg(F.sum("volume").alias("volume"),
                                       F.sum("rate_num").alias("rate_num"))
    return (agg.select("sector", F.col("volume").cast("decimal(29,4)").alias("volume"), _rate())
               .orderBy(F.col("volume").desc_nulls_last(), F.col("sector").asc_nulls_last()))


def sales_targets(loans: DataFrame, schools: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Numbered list of schools to visit.

    Eligible: no payment plan and a last sales cycle strictly before
    ``as_of`` minus one year (NULLs excluded).  Ranked by loan volume
    originated in [as_of - 1 year, as_of], largest first, NULL volumes last,
    ties by school id.
    """
    as_of = as_date(as_of)
    year_ago = shift_years(as_of, -1)
    eligible = schools.where((F.col("payment_plan_enabled") == F.lit(False))
                             & (F.col("last_sales_cycle") < F.lit(year_ago)))
    trailing = (loans.where(F.col(ORIGINATED).between(F.lit(year_ago), F.lit(as_of)))
                     .groupBy("school_id").agg(F.sum(AMOUNT).alias("trailing_volume")))
    targets = trailing.join(eligible.select("school_id", "last_sales_cycle"), "school_id").select(
        "school_id", "last_sales_cycle",
        F.col("trailing_volume").cast("decimal(29,4)").alias("trailing_volume"))
    numbered = number_rows(targets, [F.col("trailing_volume").desc_nulls_last(), F.col("school_id").asc()],
                           name="position")
    return numbered.select(F.col("position").cast("int"), "school_id", "last_sales_cycle",
                           "trailing_volume")


def school_quarter_volume(loans: DataFrame) -> DataFrame:
    """Loan count, volume and weighted rate per school and calendar quarter."""
    dated = loans.where(F.col(ORIGINATED).isNotNull())
    agg = _loan_sums(dated, ["school_id", F.year(ORIGINATED).alias("year"),
                             F.quarter(ORIGINATED).alias("quarter")])
    return agg.select("school_id", F.col("year").cast("int"), F.col("quarter").cast("int"),
                      "loans", F.col("volume").cast("decimal(29,4)").alias("volume"), _rate())


def sector_volume_by_year(loans: DataFrame, schools: DataFrame) -> DataFrame:
    """Yearly volume and weighted rate per sector, with the year's share of the sector."""
    dated = loans.where(F.col(ORIGINATED).isNotNull())
    per_school = _loan_sums(dated, ["school_id", F.year(ORIGINATED).alias("year")])
    joined = per_school.join(schools.select("school_id", "sector"), "school_id")
    agg = joined.groupBy("sector", "year").agg(F.sum("loans").alias("loans"),
                                               F.sum("volume").alias("volume"),
                                               F.sum("rate_num").alias("rate_num"))
    total = F.sum("volume").over(Window.partitionBy("sector"))
    return agg.select("sector", F.col("year").cast("int"), F.col("loans").cast("bigint"),
                      F.col("volume").cast("decimal(29,4)").alias("volume"), _rate(),
                      safe_ratio(F.col("volume"), total).alias("share"))


def unmatched_schools(loans: DataFrame, schools: DataFrame) -> DataFrame:
    """School ids on loans that match no school, with counts, amounts and dates."""
    per_school = loans.where(F.col("school_id").isNotNull()).groupBy("school_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(AMOUNT).cast("decimal(29,4)").alias("volume"),
        F.min(ORIGINATED).alias("first_date"),
        F.max(ORIGINATED).alias("last_date"))
    return per_school.join(schools.select("school_id"), "school_id", "left_anti")


def loan_report(loans: DataFrame, schools: DataFrame, labels: DataFrame, path: str,
                as_of=DEFAULT_AS_OF, source: str = "loans") -> DataFrame:
    """Publish the three report sections under ``path`` and read them back.

    Each section is stamped with the run date and source.  The returned
    frame lists every published row as JSON with its section name.
    """
    sections = {
        "quarter_volumes": quarterly_volume(loans, labels),
        "sector_summary": sector_summary(loans, schools),
        "sales_targets": sales_targets(loans, schools, as_of),
    }
    return write_report(sections, path, as_date(as_of), source)


# ---------------------------------------------------------------- jobs

def _labels(spark: SparkSession, labels: list[str]) -> DataFrame:
    return spark.createDataFrame([(x,) for x in labels], "label STRING")


def run_quarterly_loan_volume(spark: SparkSession, folder: str, labels: list[str] | None = None) -> DataFrame:
    return quarterly_volume(read_table(spark, folder, "loans"), _labels(spark, labels or DEFAULT_QUARTERS))


def run_sector_loan_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sector_summary(read_table(spark, folder, "loans"), read_table(spark, folder, "schools"))


def run_school_sales_targets(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return sales_targets(read_table(spark, folder, "loans"), read_table(spark, folder, "schools"), as_of)


def run_school_quarter_volume(spark: SparkSession, folder: str) -> DataFrame:
    return school_quarter_volume(read_table(spark, folder, "loans"))


def run_sector_volume_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return sector_volume_by_year(read_table(spark, folder, "loans"), read_table(spark, folder, "schools"))


def run_unmatched_loan_schools(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_schools(read_table(spark, folder, "loans"), read_table(spark, folder, "schools"))


def run_loan_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    return loan_report(read_table(spark, folder, "loans"), read_table(spark, folder, "schools"),
                       _labels(spark, DEFAULT_QUARTERS), path or scratch_path(spark, "loan_report"))


# ---------------------------------------------------------------- DuckDB statements the tests compare with

QUARTERLY_LOAN_VOLUME_SQL = """
WITH labels(label) AS (VALUES ('Q4 2014'), ('Q1 2019'), ('Q2 2019'), ('Q3 2019'), ('Q4 2019'),
  ('Q1 2020'), ('Q2 2020'), ('Q3 2020'), ('Q4 2020'), ('Q1 2021'), ('Q2 2021')),
p AS (SELECT label, TRY_CAST(right(label, 4) AS INT) AS y,
             TRY_CAST(substr(label, strpos(label, 'Q') + 1, 1) AS INT) AS q FROM labels)
SELECT label, y::INT AS year, q::INT AS quarter,
       coalesce((SELECT sum(original_loan_amount) FROM loans
                 WHERE year(loan_origination_date) = y AND quarter(loan_origination_date) = q), 0)
         ::DECIMAL(29,4) AS volume
FROM p
"""

SECTOR_LOAN_SUMMARY_SQL = """
SELECT s.sector, sum(l.original_loan_amount)::DECIMAL(29,4) AS volume,
       CASE WHEN sum(l.original_loan_amount) = 0 THEN NULL ELSE
         (sum(l.original_loan_amount * l.interest_rate) / sum(l.original_loan_amount))::DOUBLE END
         AS weighted_rate
FROM loans l JOIN schools s ON l.school_id = s.school_id
GROUP BY s.sector ORDER BY volume DESC NULLS LAST, s.sector NULLS LAST
"""

SCHOOL_SALES_TARGETS_SQL = """
WITH t AS (
  SELECT s.school_id, s.last_sales_cycle, sum(l.original_loan_amount)::DECIMAL(29,4) AS trailing_volume
  FROM schools s JOIN loans l ON l.school_id = s.school_id
  WHERE s.payment_plan_enabled = false AND s.last_sales_cycle < DATE '2020-07-01'
    AND l.loan_origination_date BETWEEN DATE '2020-07-01' AND DATE '2021-07-01'
  GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY trailing_volume DESC NULLS LAST, school_id))::INT AS position,
       school_id, last_sales_cycle, trailing_volume
FROM t ORDER BY position
"""

SCHOOL_QUARTER_VOLUME_SQL = """
SELECT school_id, year(loan_origination_date)::INT AS year, quarter(loan_origination_date)::INT AS quarter,
       count(*)::BIGINT AS loans, sum(original_loan_amount)::DECIMAL(29,4) AS volume,
       CASE WHEN sum(original_loan_amount) = 0 THEN NULL ELSE
         (sum(original_loan_amount * interest_rate) / sum(original_loan_amount))::DOUBLE END AS weighted_rate
FROM loans WHERE loan_origination_date IS NOT NULL GROUP BY 1, 2, 3
"""

SECTOR_VOLUME_BY_YEAR_SQL = """
WITH a AS (
  SELECT s.sector, year(l.loan_origination_date)::INT AS year, count(*)::BIGINT AS loans,
         sum(l.original_loan_amount) AS volume, sum(l.original_loan_amount * l.interest_rate) AS num
  FROM loans l JOIN schools s ON l.school_id = s.school_id
  WHERE l.loan_origination_date IS NOT NULL GROUP BY 1, 2)
SELECT sector, year, loans, volume::DECIMAL(29,4) AS volume,
       CASE WHEN volume = 0 THEN NULL ELSE (num / volume)::DOUBLE END AS weighted_rate,
       CASE WHEN sum(volume) OVER (PARTITION BY sector) = 0 THEN NULL
            ELSE (volume / sum(volume) OVER (PARTITION BY sector))::DOUBLE END AS share
FROM a
"""

UNMATCHED_LOAN_SCHOOLS_SQL = """
SELECT l.school_id, count(*)::BIGINT AS loans, sum(l.original_loan_amount)::DECIMAL(29,4) AS volume,
       min(l.loan_origination_date) AS first_date, max(l.loan_origination_date) AS last_date
FROM loans l WHERE l.school_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM schools s WHERE s.school_id = l.school_id)
GROUP BY l.school_id
"""
