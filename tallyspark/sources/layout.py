"""Table layouts that save work later: buckets for joins, sorted files for lookups.

Both cost one shuffle when the table is written and pay off each time it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_buckets(df: DataFrame, name: str, key: str, buckets: int, path: str | None = None) -> DataFrame:
    """Store ``df`` as the catalog table ``name``, dealt into ``buckets`` by ``key`` and sorted by it.

    Two tables with the same number of buckets join on their keys without a
    shuffle: each task reads one bucket of both. Choose a number that keeps a
    bucket within a task's memory at the size the tables will reach. A table of
    that name is replaced.
    """
    writer = df.repartition(buckets, key).write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def write_sorted(df: DataFrame, path: str, by: list[str], lookups: dict[str, int], group_mb: int = 128) -> None:
    """Write ``df`` in ranges of ``by``, with Parquet bloom filters for exact lookups in other columns.

    Filters on the leading columns of ``by`` skip all row groups outside the
    range asked for. ``lookups`` gives each looked-up column with about how many
    different values a file holds; a row group whose filter lacks the value is
    skipped as well.
    """
    writer = (df.repartitionByRange(*by).sortWithinPartitions(*by).write.mode("overwrite")
                .option("parquet.block.size", group_mb << 20))
    for column, values in lookups.items():
        writer = (writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
                        .option(f"parquet.bloom.filter.expected.ndv#{column}", values))
    writer.parquet(path)


def find_rows(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """Rows of a table whose ``column`` equals ``value``; the comparison reaches the files."""
    return spark.read.parquet(path).where(F.col(column) == F.lit(value))
