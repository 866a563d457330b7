"""Row identity, durable intermediate results and byte-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

ROW = "_row"


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a unique number per row in ``_row``, stored so that every later read sees the same numbers."""
    return durable(df.withColumn(ROW, F.monotonically_increasing_id()))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key(text: str = "text") -> Column:
    """A 64-bit key of a text; with doc_id it tells rows apart that share an id."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose (doc_id, text key) stand in ``dropped`` (columns doc_id, text_key).

    NULL ids compare as equal, so a row without an id can be dropped too.
    The join hides behind its own names, so columns of ``docs`` may clash with nothing.
    """
    gone = dropped.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_key"))
    same = docs["doc_id"].eqNullSafe(gone["_gone_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == gone["_gone_key"])
    return docs.join(gone, same, "left_anti")


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``most_bytes`` of text (one row at least)."""
    for batch in batches:
        column = batch.column(text)
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        yield batch.slice(start)


def map_texts(df: DataFrame, piece: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              most_bytes: int = 1 << 20) -> DataFrame:
    """Apply ``piece`` to byte-bounded slices of ``df`` (which has a column ``text``) inside Spark's tasks."""
    def run(batches):
        for part in slices(batches, most_bytes=most_bytes):
            yield piece(part)
        pa.default_memory_pool().release_unused()  # Spark keeps the worker for later tasks
    return df.mapInArrow(run, schema)
