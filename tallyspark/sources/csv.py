"""CSV sources: fixed-schema exports and headerless files named by a dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import number_rows
from .versions import publish

# Local timestamps in exports: date, time and an optional microsecond fraction.
DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def load_csv(spark: SparkSession, path: str, schema: str, header: bool = True,
             timestamp_format: str = DEFAULT_TIMESTAMP_FORMAT) -> DataFrame:
    """Read CSV with a fixed schema; columns bind by position, a bad line fails.

    The header line (if any) is skipped, never used for names.  Empty
    fields are NULL.
    """
    return (spark.read.schema(schema)
                 .option("header", header).option("enforceSchema", True)
                 .option("mode", "FAILFAST").option("escape", '"')
                 .option("timestampNTZFormat", timestamp_format)
                 .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                 .csv(path))


def reload_table(spark: SparkSession, csv_path: str, schema: str, target: str, **options) -> DataFrame:
    """Replace every row of the table at ``target`` with the CSV files' rows.

    The new rows become visible once all files are parsed, so a bad line
    leaves the previous table in place; reruns give the same table. Read it
    with ``versions.read_published``.
    """
    return publish(load_csv(spark, csv_path, schema, **options), target)


def read_dictionary(spark: SparkSession, path: str) -> list[str]:
    """Column names from ``name: description`` lines, in line order.

    The dictionary is metadata with one line per column, so its names are
    brought to the driver to name the data frame's columns.
    """
    lines = spark.read.text(path).withColumn("_line", F.monotonically_increasing_id())
    named = (lines.where(F.instr("value", ":") > 0)
                  .select("_line", F.trim(F.substring_index("value", ":", 1)).alias("name"))
                  .orderBy("_line"))
    return [r.name for r in named.collect()]


def load_with_dictionary(spark: SparkSession, csv_path: str, dictionary_path: str) -> DataFrame:
    """Headerless CSV named from the dictionary, with types inferred from the data.

    Inference reads the data once more; columns whose fields are all
    integers become INT, the rest STRING, with their text as it stands.
    """
    names = read_dictionary(spark, dictionary_path)
    reader = (spark.read.option("header", False).option("escape", '"').option("mode", "FAILFAST")
                   .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    found = reader.option("inferSchema", True).csv(csv_path).dtypes
    if len(found) != len(names):
        raise ValueError(f"dictionary names {len(names)} columns, the data has {len(found)}")
    schema = ", ".join(f"{column} {'INT' if kind == 'int' else 'STRING'}" for column, kind in found)
    return reader.option("inferSchema", False).schema(schema).csv(csv_path).toDF(*names)


def export_indexed_csv(df: DataFrame, order: list, path: str, columns: list[str] | None = None,
                       index_name: str = "") -> None:
    """Write headered CSV with a leading 0-based index following ``order``.

    ``columns`` (default: all) are written after the index; the ordering
    columns need not be among them.  The index is numbered without a
    single-task window; files are written in index order.  Values with
    commas or quotes are quoted (quotes doubled), NULL is an empty field,
    and blanks around values are kept.
    """
    numbered = number_rows(df, order, name="_idx", start=0)
    out = (numbered.select(F.col("_idx").alias(index_name), *(columns or df.columns))
                   .sortWithinPartitions(index_name))
    (out.write.mode("overwrite")
        .option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))
