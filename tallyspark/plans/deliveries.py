"""Monthly order exports, loaded only where they agree with their control totals.

Each delivery is the CSV export of one month, sent with the number of its rows and
the sum of their spend. All deliveries are read in one pass that writes the rows
and adds up both totals on the way (``DataFrame.observe``), so they describe just
the rows that were written. Then the months that agree are published together; a
month that doesn't agree keeps its earlier rows.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..sources.csv import load_csv
from ..sources.versions import publish_version, write_version

DELIVERY_SCHEMA = ("company_id BIGINT, orderid BIGINT, totalspend DECIMAL(19,4), date_completed_localtime TIMESTAMP_NTZ, "
                   "userid BIGINT, delivery DATE")
OUTCOME_SCHEMA = ("month DATE, control_rows BIGINT, control_spend DECIMAL(29,4), loaded_rows BIGINT, loaded_spend DECIMAL(29,4), "
                  "published BOOLEAN")


def load_deliveries(spark: SparkSession, deliveries: str, controls: dict[_dt.date, tuple[int, Decimal]], target: str) -> DataFrame:
    """Load the exports in ``deliveries`` into the order table at ``target`` and tell what became of each month.

    ``deliveries`` holds a folder ``delivery=<first day>`` of CSV files per
    month, and ``controls`` the rows and spend each should have. A month without
    control totals is never published, and one whose files are missing counts as
    delivered without rows. Read the table with ``sources.versions.read_published``.
    """
    totals = Observation()
    metrics = [F.lit(0).alias("none")] if not controls else []
    for month in controls:
        own = F.col("delivery") == F.lit(month)
        metrics += [F.count_if(own).alias(f"rows {month}"), F.sum(F.when(own, F.col("totalspend"))).alias(f"spend {month}")]
    loaded = write_version(load_csv(spark, deliveries, DELIVERY_SCHEMA).observe(totals, *metrics), target, "delivery")
    outcome = []
    for month, (rows, spend) in sorted(controls.items()):
        found = totals.get[f"rows {month}"], totals.get[f"spend {month}"] or Decimal(0)
        outcome.append((month, rows, spend, *found, found == (rows, spend)))
    publish_version(spark, target, loaded, {str(month) for month, *_, agrees in outcome if agrees})
    return spark.createDataFrame(outcome, OUTCOME_SCHEMA)
