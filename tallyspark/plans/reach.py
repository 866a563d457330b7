"""How many different buyers a business type reached in any span of months.

Buyers of several months can't be added up, since many come back. So each business
type and month gets a sketch of its buyers, which is stored; sketches merge into the
sketch of a span, and its estimate counts every buyer once. Questions about spans
read the stored sketches, a few kilobytes each, and never the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..session import scratch_path
from ..sources.tables import read_table
from ..sources.versions import publish, read_published

PRECISION = 14      # a sketch has 2 to the power of this many registers; the standard error is 0.8 %


def monthly_buyers(companies: DataFrame, orders: DataFrame) -> DataFrame:
    """(business_type, month, buyers): a sketch of the distinct buyers per business type and calendar month."""
    typed = companies.select(F.col("id").alias("company_id"), "business_type")
    return (orders.where(F.col("userid").isNotNull()).join(typed, "company_id")
                  .groupBy("business_type", month_start("date_completed_localtime").alias("month"))
                  .agg(F.hll_sketch_agg("userid", PRECISION).alias("buyers")))


def reach_by_span(summaries: DataFrame) -> DataFrame:
    """Estimated distinct buyers for every pair of first and last month of a business type.

    From each first month on, the sketches are merged month by month.
    """
    first = summaries.select(F.col("business_type").alias("_type"), F.col("month").alias("first_month"))
    spans = first.join(summaries, F.col("_type").eqNullSafe(F.col("business_type")) & (F.col("month") >= F.col("first_month")))
    so_far = Window.partitionBy("business_type", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select("business_type", "first_month", F.col("month").alias("last_month"),
                        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far)).alias("buyers_approx"))


def refresh_monthly_buyers(companies: DataFrame, orders: DataFrame, path: str) -> None:
    """Store the sketches of all months that ``orders`` has rows of; other stored months stay.

    ``orders`` must hold those months whole.
    """
    publish(monthly_buyers(companies, orders), path, "month")


def run_buyer_reach_by_span(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "monthly-buyers")
    refresh_monthly_buyers(read_table(spark, folder, "companies"), read_table(spark, folder, "shop_orders"), path)
    return reach_by_span(read_published(spark, path))


# Exact counts that the estimates are tested against.
BUYER_REACH_BY_SPAN_SQL = """
WITH bought AS (
  SELECT DISTINCT c.business_type, date_trunc('month', o.date_completed_localtime)::DATE AS month, o.userid
  FROM shop_orders o JOIN companies c ON o.company_id = c.id WHERE o.userid IS NOT NULL),
months AS (SELECT DISTINCT business_type, month FROM bought)
SELECT a.business_type, a.month AS first_month, z.month AS last_month, count(DISTINCT b.userid) AS buyers
FROM months a JOIN months z ON a.business_type IS NOT DISTINCT FROM z.business_type AND a.month <= z.month
  JOIN bought b ON b.business_type IS NOT DISTINCT FROM a.business_type AND b.month BETWEEN a.month AND z.month
GROUP BY 1, 2, 3
"""
