"""Structured Streaming jobs over arriving orders and documents.

All jobs take a streaming DataFrame (any source: files, Kafka, ...) and
write through a checkpointed sink, so a stopped query restarts where it
left off without losing or double-counting rows:

* ``start_order_ingest``: de-duplicated order table.  The state holds the
  order ids seen so far (no watermark, so late rows are never dropped); new
  orders go into the exactly-once file sink.
* ``start_latest_documents``: stateful aggregation in update mode.  Each
  micro-batch's changed rows go to a folder of their own through
  ``foreachBatch``; a replayed batch overwrites its own folder, so the
  changelog stays exact.  Every ``WHOLE_EVERY``-th batch writes the current
  row of every key instead, and ``read_changelog`` starts there, so its work
  doesn't grow with the number of batches.
* ``start_monthly_spend``: the same state of order ids.  Each batch adds the
  orders and spend of its new orders to the changelog, and
  ``read_monthly_spend`` sums them up.
* ``start_cohort_counts``: the state holds each user's order months.  When
  they change, the user leaves the cohort cells of the old months (-1) and
  enters those of the new ones (+1), so a late order moves its user to the
  earlier cohort.  The same changelog keeps the sums of these changes, and
  ``read_cohort_counts`` adds them up without looking at any user.

State grows with the distinct keys (order ids, users, client and document
pairs); ``use_rocksdb_state`` switches the session to the RocksDB state
store so that state lives on local disk rather than the executor heap.
Order ids and users are many and small, so the state keeps them in ``GROUPS``
packed groups by their hash: a batch reads and writes a group once, not every
id by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.dates import calendar_months, month_start
from ..operators.relational import latest_per_key

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (set before the first start of a query)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _start(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


# ---------------------------------------------------------------- new orders

GROUPS = 1 << 10    # of order ids or users in the state; a checkpoint is bound to this number


def _group(key: str) -> Column:
    """The state group of a key; NULL has one of its own."""
    return F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(GROUPS))).otherwise(-1).cast("int").alias("group")


def _packed(columns: dict) -> pd.DataFrame:
    """One row with an array per column, which passes from Python to Spark much faster than many rows."""
    return pd.DataFrame({name: [values] for name, values in columns.items()})


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select("group", F.inline(F.arrays_zip(*columns)))


def _keep_unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first row of every order id that the state doesn't hold yet."""
    seen = np.frombuffer(state.get[0], np.int64) if state.exists else np.empty(0, np.int64)
    for orders in batches:
        ids, first = np.unique(orders["orderid"].to_numpy(), return_index=True)
        new = np.isin(ids, seen, assume_unique=True, invert=True)
        seen = np.concatenate([seen, ids[new]])
        yield _packed({"group": key[0]} | {c: orders[c].to_numpy()[first[new]] for c in orders.columns if c != "group"})
    state.update((seen.tobytes(),))


def new_orders(orders: DataFrame) -> DataFrame:
    """Each orderid of a stream once, however late or often it is repeated.

    The other columns pass through the state function as text, which is exact
    for numbers, decimals, dates and timestamps.
    """
    columns = orders.columns
    rows = orders.select(_group("orderid"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c == "orderid" else F.col(c).cast("string")
                                              for c in columns])
    packed = ", ".join(f"`{c}` ARRAY<{'BIGINT' if c == 'orderid' else 'STRING'}>" for c in columns)
    fresh = _unpacked(rows.groupBy("group").applyInPandasWithState(
        _keep_unseen, f"group INT, {packed}", "seen BINARY", "append", GroupStateTimeout.NoTimeout), columns)
    fresh = fresh.withColumn("orderid", F.when(F.col("group") >= 0, F.col("orderid")))
    return fresh.select(*[F.col(c).cast(orders.schema[c].dataType).alias(c) for c in columns])


# ---------------------------------------------------------------- order ingest

def start_order_ingest(orders: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append each new orderid once to the Parquet order table at ``target``."""
    writer = (new_orders(orders).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    return _start(writer, available_now).start()


# ---------------------------------------------------------------- changelog aggregations

SPEND_KEYS = ["company_id", "month_start"]
DOCUMENT_KEYS = ["people_id", "event_definition_id"]
WHOLE_EVERY = 50    # batches from one whole table in a changelog to the next


def _changelog_writer(path: str, current: Callable[[DataFrame], DataFrame], whole_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        whole = batch_id % whole_every == whole_every - 1
        if whole and batch_id:
            before = _since_whole(batch.sparkSession, path, batch_id).select(*batch.columns, "batch_id")
            batch = current(before.unionByName(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))))
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/whole={str(whole).lower()}/batch_id={batch_id}")
    return write


def _since_whole(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The changelog from its last whole table on, or as it was before a batch."""
    log = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    last = log.where(F.col("whole").cast("boolean")).agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") >= (last or 0)).drop("whole")


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    return latest_per_key(log, keys, ["batch_id"], [c for c in log.columns if c not in keys and c != "batch_id"])


def start_changelog(updates: DataFrame, path: str, checkpoint: str, keys: list[str], available_now: bool = True,
                    whole_every: int = WHOLE_EVERY) -> StreamingQuery:
    """Write an update-mode aggregation by ``keys`` as one changelog folder per micro-batch."""
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                     .foreachBatch(_changelog_writer(path, lambda log: _newest(log, keys), whole_every)))
    return _start(writer, available_now).start()


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value per key: the row from the newest batch that changed it."""
    return _newest(_since_whole(spark, path), keys)


def monthly_spend(orders: DataFrame) -> DataFrame:
    """Orders and spend per (company, month) of different orders."""
    return orders.groupBy(*SPEND_KEYS).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("totalspend").cast("decimal(29,4)").alias("total_spend"))


def _total_spend(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*SPEND_KEYS).agg(
        F.sum("orders").alias("orders"), F.sum("total_spend").cast("decimal(29,4)").alias("total_spend"))


def start_monthly_spend(orders: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                        whole_every: int = WHOLE_EVERY) -> StreamingQuery:
    """Keep the orders and spend of every company and month current at ``path`` while orders arrive."""
    write = _changelog_writer(path, _total_spend, whole_every)
    new = new_orders(orders.select(
        "orderid", "company_id", month_start("date_completed_localtime").alias("month_start"), "totalspend"))
    writer = (new.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: write(monthly_spend(batch), number)))
    return _start(writer, available_now).start()


def read_monthly_spend(spark: SparkSession, path: str) -> DataFrame:
    """Current orders and spend per (company_id, month_start)."""
    return _total_spend(_since_whole(spark, path))


def latest_document_updates(events: DataFrame) -> DataFrame:
    """Newest document date and document count per (client, definition)."""
    return (events.where(F.col("people_id").isNotNull())
                  .groupBy("people_id", "event_definition_id")
                  .agg(F.max("actual_date").alias("latest_actual"), F.count(F.lit(1)).alias("documents")))


def start_latest_documents(events: DataFrame, path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    return start_changelog(latest_document_updates(events), path, checkpoint, DOCUMENT_KEYS, available_now)


def read_latest_documents(spark: SparkSession, path: str) -> DataFrame:
    return read_changelog(spark, path, DOCUMENT_KEYS).select(
        "people_id", "event_definition_id", "latest_actual", F.col("documents").cast("bigint"))


# ---------------------------------------------------------------- cohort counts

FIRST_MONTH = "DATE'1970-01-01'"
NO_MONTH = np.iinfo(np.int32).max       # of an order without a date
HISTORY = {"business_type": np.int32, "userid": np.int64, "month": np.int32}


def user_months(orders: DataFrame, companies: DataFrame) -> DataFrame:
    """(business_type, userid, month) of each order, months counted from ``FIRST_MONTH``, with the user's state group."""
    c = companies.where(F.col("business_type").isNotNull()).select("id", F.col("business_type").cast("int"))
    month = calendar_months(F.expr(FIRST_MONTH), "date_completed_localtime")
    return (orders.where(F.col("userid").isNotNull())
                  .join(c, orders["company_id"] == c["id"], "inner")
                  .select(_group("userid"), "business_type", F.col("userid").cast("bigint"),
                          F.coalesce(month, F.lit(int(NO_MONTH))).alias("month")))


def _move_users(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add the batch's months to the users' histories; return the cohort cells that users enter (+1) and leave (-1)."""
    known = [np.frombuffer(x, kind) for x, kind in zip(state.get, HISTORY.values())] if state.exists else [[], [], []]
    orders = [[x[column].to_numpy() for column in HISTORY] for x in batches]
    kind, user, month = (np.concatenate(x).astype(k) for x, k in zip(zip(known, *orders), HISTORY.values()))
    new = np.arange(len(month)) >= len(known[0])

    order = np.lexsort((new, month, user, kind))        # a known month stands before its repeats
    kind, user, month, new = kind[order], user[order], month[order], new[order]
    starts = np.r_[True, (kind[1:] != kind[:-1]) | (user[1:] != user[:-1])]
    once = starts | np.r_[True, month[1:] != month[:-1]]
    kind, user, month, new, starts = kind[once], user[once], month[once], new[once], starts[once]
    state.update((kind.tobytes(), user.tobytes(), month.tobytes()))

    number, first = np.cumsum(starts) - 1, np.flatnonzero(starts)
    cohort = month[first][number]
    before = np.minimum.reduceat(np.where(new, NO_MONTH, month), first)[number]
    moved = ~new & (before != cohort)
    enters = new | moved
    yield _packed({
        "group": key[0], "business_type": np.r_[kind[enters], kind[moved]], "cohort": np.r_[cohort[enters], before[moved]],
        "month": np.r_[month[enters], month[moved]], "change": np.repeat([1, -1], [enters.sum(), moved.sum()])})


def cohort_changes(months: DataFrame) -> DataFrame:
    """Changes of the cohort cells by users with new months, from a stream of ``user_months``."""
    moves = months.groupBy("group").applyInPandasWithState(
        _move_users, "group INT, business_type ARRAY<INT>, cohort ARRAY<INT>, month ARRAY<INT>, change ARRAY<BIGINT>",
        "business_types BINARY, users BINARY, months BINARY", "append", GroupStateTimeout.NoTimeout)
    cohort, month = (F.nullif(F.col(c), F.lit(int(NO_MONTH))) for c in ("cohort", "month"))
    return _unpacked(moves, ["business_type", "cohort", "month", "change"]).select(
        "business_type", F.add_months(F.expr(FIRST_MONTH), cohort).alias("cohort_start"), (month - cohort).alias("retention_month"), "change")


def _summed(changes: DataFrame) -> DataFrame:
    cell = ["business_type", "cohort_start", "retention_month"]
    return changes.groupBy(*cell).agg(F.sum("change").alias("change")).where("change != 0")


def start_cohort_counts(orders: DataFrame, companies: DataFrame, path: str, checkpoint: str,
                        available_now: bool = True, whole_every: int = WHOLE_EVERY) -> StreamingQuery:
    """Keep the users of every cohort cell current at ``path`` while orders arrive."""
    write = _changelog_writer(path, _summed, whole_every)
    changes = cohort_changes(user_months(orders, companies))
    writer = (changes.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: write(_summed(batch), number)))
    return _start(writer, available_now).start()


def read_cohort_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current users per (business_type, cohort_start, retention_month)."""
    return _summed(_since_whole(spark, path)).select("business_type", "cohort_start", "retention_month", F.col("change").alias("users"))
