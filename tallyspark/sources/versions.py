"""Tables that are replaced in one step, whole or part by part.

A published table is a folder of versions and a list of which version each part
comes from. New rows go to a version folder of their own; then one small file, the
next list, is moved into place. Until then readers see the old rows, and a job that
fails while writing changes nothing for them::

    <path>/data/<version>/...        rows, in one folder per part if the table has parts
    <path>/lists/00000012.json       the newest list names the current folders

Read such a table with ``read_published``. Old versions stay readable for queries
that began before the switch; nothing here deletes them. ``superseded`` lists those
that no list from a given number on uses, for a clean-up job of your own.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WHOLE = ""      # name of the only part of a table without parts


@dataclass(frozen=True)
class Version:
    """Rows that are written but not published: the folder of each part, below the table's path."""

    folders: dict[str, str]
    schema: dict


def _files(spark: SparkSession, path: str):
    """The path's file system and a function that makes its paths."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), to_path


def _lists(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all lists, oldest first."""
    files, to_path = _files(spark, path)
    folder = to_path(f"{path}/lists")
    if not files.exists(folder):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(folder)]
    return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))


def _read_list(spark: SparkSession, path: str, number: int) -> dict:
    files, to_path = _files(spark, path)
    stream = files.open(to_path(f"{path}/lists/{number:08}.json"))
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_version(df: DataFrame, path: str, part: str | None = None) -> Version:
    """Write the rows of a new version without publishing them. ``part`` is a column whose values name the parts."""
    spark = df.sparkSession
    folder = f"data/{uuid.uuid4().hex}"
    if part is None:
        df.write.parquet(f"{path}/{folder}")
        return Version({WHOLE: folder}, df.schema.jsonValue())
    # The parts' names stand in the folders' names, so the rows keep the column as it is.
    df.withColumn("part", F.col(part).cast("string")).write.partitionBy("part").parquet(f"{path}/{folder}")
    files, to_path = _files(spark, path)
    written = [entry.getPath().getName() for entry in files.listStatus(to_path(f"{path}/{folder}"))]
    unescape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    return Version({unescape(name.removeprefix("part=")): f"{folder}/{name}" for name in written if name.startswith("part=")},
                   df.schema.jsonValue())


def publish_version(spark: SparkSession, path: str, version: Version, parts: set[str] | None = None) -> None:
    """Make a written version current, all of it or only the given parts; the table's other parts stay.

    A part that is named but has no rows in the version becomes empty. Of two
    jobs that publish at the same time, one fails and leaves no trace.
    """
    numbers = _lists(spark, path)
    current = _read_list(spark, path, numbers[-1])["folders"] if numbers and WHOLE not in version.folders else {}
    for name in version.folders if parts is None else parts:
        current.pop(name, None)
        if name in version.folders:
            current[name] = version.folders[name]
    files, to_path = _files(spark, path)
    draft = to_path(f"{path}/lists/{uuid.uuid4().hex}.draft")
    stream = files.create(draft, False)
    stream.writeBytes(json.dumps({"folders": current, "schema": version.schema}))      # ASCII
    stream.close()
    target = to_path(f"{path}/lists/{numbers[-1] + 1 if numbers else 0:08}.json")
    if files.exists(target) or not files.rename(draft, target):
        files.delete(draft, False)
        raise RuntimeError(f"another job has just published {path}")


def publish(df: DataFrame, path: str, part: str | None = None) -> DataFrame:
    """Replace the table at ``path``, or only the parts that ``df`` has rows of, and read it back."""
    publish_version(df.sparkSession, path, write_version(df, path, part))
    return read_published(df.sparkSession, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a published table; it may have none."""
    numbers = _lists(spark, path)
    if not numbers:
        raise FileNotFoundError(f"nothing is published at {path}")
    current = _read_list(spark, path, numbers[-1])
    schema = StructType.fromJson(current["schema"])
    if not current["folders"]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{folder}" for folder in current["folders"].values()])


def superseded(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Folders of rows that none of the ``keep`` newest lists uses. They may belong to a job that is still writing."""
    files, to_path = _files(spark, path)
    used = {folder for number in _lists(spark, path)[-keep:] for folder in _read_list(spark, path, number)["folders"].values()}
    found = []
    for entry in files.listStatus(to_path(f"{path}/data")):
        folder = f"data/{entry.getPath().getName()}"
        inside = [f"{folder}/{e.getPath().getName()}" for e in files.listStatus(entry.getPath())]
        parts = [name for name in inside if name.split("/")[-1].startswith("part=")]
        found += [f"{path}/{name}" for name in parts or [folder] if name not in used]
    return found
