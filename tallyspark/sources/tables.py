"""Loading the Parquet tables the reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet keeps the scan lazy: later projections and filters are pushed
    into the reader, so a report only reads the columns and row groups it
    needs.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
