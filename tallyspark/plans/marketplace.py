"""Marketplace reports: companies and their completed orders.

Inputs are ``companies (id, business_type, is_active)`` and ``shop_orders
(company_id, orderid, totalspend, date_completed_localtime, userid)``.  The
order export is dirty: repeated rows, unknown or NULL companies, guest
checkouts without a user and one company holding a large share of rows.
Every report states how it treats those rows.

Scale notes.  Joins to ``companies`` are left to the planner: with AQE a
small side becomes a broadcast join after its real size is known, and a
large one stays a sort-merge join whose skewed company partition is split.
Distinct counts are expressed as group-bys with map-side combine, never as
windows over a company or user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import calendar_months, month_label, month_start
from ..functions.money import rounded_percent
from ..operators.relational import duplicate_keys, in_even_parts
from ..session import checkpoint_root, scratch_path
from ..sources.layout import write_buckets
from ..sources.sinks import path_exists, write_table
from ..sources.tables import read_table

ORDER_COLUMNS = ["company_id", "orderid", "totalspend", "date_completed_localtime", "userid"]
UNIFIED_COLUMNS = ["id", "business_type", "is_active", "orderid", "totalspend",
                   "date_completed_localtime", "userid"]
UNIFIED_SCHEMA = ("id BIGINT, business_type INT, is_active BOOLEAN, orderid BIGINT, totalspend DECIMAL(19,4), "
                  "date_completed_localtime TIMESTAMP_NTZ, userid BIGINT")


def unified_orders(companies: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of orders to their company: the seven-column unified table.

    Repeated order rows stay repeated; orders with a NULL or unknown company
    drop out; inactive companies are kept.
    """
    c = companies.select("id", "business_type", "is_active")
    joined = orders.join(c, orders["company_id"] == c["id"], "inner")
    return joined.select(*[c[x] for x in ("id", "business_type", "is_active")],
                         *[orders[x] for x in UNIFIED_COLUMNS[3:]])


def cohort_cells(df: DataFrame, groups: list[str], user: str = "userid",
                 ts: str = "date_completed_localtime") -> DataFrame:
    """Distinct users per (groups..., cohort_start, retention_month).

    A user's cohort is the month of their first order within the group.
    Each user's distinct order months are gathered in one partial aggregate
    (bounded by the months in the data, whatever the order volume), the
    first of them is the cohort, and every month becomes one cell entry, so
    a plain count per cell is the exact distinct user count.
    """
    months = df.where(F.col(user).isNotNull()).select(*groups, user, month_start(ts).alias("_m"))
    per_user = months.groupBy(*groups, user).agg(F.array_sort(F.collect_set("_m")).alias("_ms"))
    entries = per_user.select(*groups, F.col("_ms")[0].alias("cohort_start"),
                              F.explode("_ms").alias("_m"))
    return (entries.groupBy(*groups, "cohort_start",
                            calendar_months("cohort_start", "_m").alias("retention_month"))
                   .agg(F.count(F.lit(1)).alias("users")))


def retention_from_cells(cells: DataFrame, groups: list[str]) -> DataFrame:
    """Add the ``MM-YYYY`` label and users as a rounded percentage of month 0."""
    w = Window.partitionBy(*groups, "cohort_start")
    base = F.max(F.when(F.col("retention_month") == 0, F.col("users"))).over(w)
    return (cells.select(*groups,
                         month_label("cohort_start").alias("month"),
                         "cohort_start",
                         F.col("retention_month").cast("int").alias("retention_month"),
                         F.col("users").cast("bigint").alias("users"),
                         rounded_percent(F.col("users"), base).alias("retention_pct"))
                 .orderBy(*groups, "cohort_start", "retention_month"))


def cohort_retention(companies: DataFrame, orders: DataFrame, business_type: int = 1) -> DataFrame:
    """Monthly cohort retention of one business type (vertical)."""
    vertical = companies.where(F.col("business_type") == business_type)
    cells = cohort_cells(unified_orders(vertical, orders), [])
    return retention_from_cells(cells, [])


def cohort_retention_by_vertical(companies: DataFrame, orders: DataFrame) -> DataFrame:
    """Cohort retention of every non-NULL business type, each with its own cohorts."""
    typed = companies.where(F.col("business_type").isNotNull())
    cells = cohort_cells(unified_orders(typed, orders), ["business_type"])
    return retention_from_cells(cells, ["business_type"])


def approx_cohort_users(companies: DataFrame, orders: DataFrame) -> DataFrame:
    """Users per cohort cell and vertical, as unrounded shares of month 0, for dashboards.

    A user stands once in a cell, so a plain count is both exact and cheaper
    than a sketch of distinct users.
    """
    typed = companies.where(F.col("business_type").isNotNull())
    cells = cohort_cells(unified_orders(typed, orders), ["business_type"])
    w = Window.partitionBy("business_type", "cohort_start")
    base = F.max(F.when(F.col("retention_month") == 0, F.col("users"))).over(w)
    return cells.select(
        "business_type", "cohort_start", F.col("retention_month").cast("int").alias("retention_month"),
        F.col("users").cast("bigint").alias("users_approx"),
        (F.col("users") * 100.0 / base).cast("double").alias("retention_pct_approx"))


def cohort_revenue_retention(companies: DataFrame, orders: DataFrame) -> DataFrame:
    """Spend of each first-purchase cohort N months later, as a share of month 0.

    Per business type: repeated order rows count once, guests are left out,
    a user's cohort is their first order month in that vertical.  Each cell
    holds the cohort's buyers and spend in that month; spend_pct is the
    cell's spend as a percentage of the cohort's month-0 spend.
    """
    typed = companies.where(F.col("business_type").isNotNull())
    rows = (_distinct_joined(typed, orders).where(F.col("userid").isNotNull())
            .select("business_type", "userid", "totalspend",
                    month_start("date_completed_localtime").alias("_m")))
    # One row per user and month from here on.
    months = rows.groupBy("business_type", "userid", "_m").agg(F.sum("totalspend").alias("_spend"))
    first = F.min("_m").over(Window.partitionBy("business_type", "userid"))
    cells = (months.withColumn("cohort_start", first)
                   .groupBy("business_type", "cohort_start",
                            calendar_months("cohort_start", "_m").alias("retention_month"))
                   .agg(F.count(F.lit(1)).alias("users"),
                        F.sum("_spend").cast("decimal(29,4)").alias("spend")))
    w = Window.partitionBy("business_type", "cohort_start")
    base = F.max(F.when(F.col("retention_month") == 0, F.col("spend"))).over(w)
    return cells.select("business_type", "cohort_start", F.col("retention_month").cast("int"), "users", "spend",
                        (F.try_divide(F.col("spend").cast("double"), base.cast("double")) * 100)
                        .alias("spend_pct"))


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids present in two or more rows, with the number of rows."""
    return duplicate_keys(orders.select("orderid"), ["orderid"], "occurrences")


def _distinct_joined(companies: DataFrame, orders: DataFrame) -> DataFrame:
    """The unified table with repeated order rows counted once, in parts whose size doesn't grow with the table."""
    return unified_orders(companies, in_even_parts(orders.select(*ORDER_COLUMNS), "orderid").distinct())


def company_order_summary(companies: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, spend, buyers and first/last order time per company with orders."""
    j = _distinct_joined(companies, orders)
    return j.groupBy("id", "business_type", "is_active").agg(
        F.count_distinct("orderid").alias("orders"),
        F.sum("totalspend").cast("decimal(29,4)").alias("total_spend"),
        F.count_distinct("userid").alias("buyers"),
        F.min("date_completed_localtime").alias("first_order"),
        F.max("date_completed_localtime").alias("last_order"))


def company_buyer_overlap(companies: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs of companies that share buyers: how many, and their part of all buyers of both.

    Counted from distinct (company, buyer) rows, so repeated orders change nothing.
    """
    buyers = orders.where(F.col("userid").isNotNull()).select(F.col("company_id").alias("id"), "userid").distinct() \
        .join(companies.select("id"), "id", "left_semi")
    known = companies.join(buyers.groupBy("id").agg(F.count("*").alias("buyers")), "id")

    def side(name: str) -> DataFrame:
        return known.select(F.col("id").alias(f"company_{name}"), F.col("business_type").alias(f"type_{name}"),
                            F.col("buyers").alias(f"buyers_{name}"))

    pairs = buyers.withColumnRenamed("id", "company_a").join(buyers.withColumnRenamed("id", "company_b"), "userid") \
        .where("company_a < company_b").groupBy("company_a", "company_b").agg(F.count("*").alias("shared_buyers"))
    return pairs.join(side("a"), "company_a").join(side("b"), "company_b").select(
        "company_a", "company_b", "type_a", "type_b", "shared_buyers", "buyers_a", "buyers_b",
        (F.col("shared_buyers") / (F.col("buyers_a") + F.col("buyers_b") - F.col("shared_buyers"))).alias("overlap"))


def monthly_spend_by_vertical(companies: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, spend and buyers per business type and calendar month."""
    j = _distinct_joined(companies, orders)
    agg = j.groupBy("business_type", month_start("date_completed_localtime").alias("month_start")).agg(
        F.count_distinct("orderid").alias("orders"),
        F.sum("totalspend").cast("decimal(29,4)").alias("total_spend"),
        F.count_distinct("userid").alias("buyers"))
    return agg.select("business_type", "month_start", month_label("month_start").alias("month"),
                      "orders", "total_spend", "buyers")


def user_first_purchase(orders: DataFrame) -> DataFrame:
    """Each buyer's first order time, month and company, order count and active months.

    The first company is the smallest non-NULL company at exactly the first
    order time; it comes from one ``min(struct)`` so no second pass is needed.
    """
    o = orders.where(F.col("userid").isNotNull())
    first = F.min(F.struct(F.col("date_completed_localtime").alias("t"),
                           F.col("company_id").isNull().alias("no_company"),
                           F.col("company_id").alias("company_id")))
    agg = o.groupBy("userid").agg(
        first.alias("_first"),
        F.count_distinct("orderid").alias("orders"),
        F.count_distinct(month_start("date_completed_localtime")).alias("active_months"))
    return agg.select(
        "userid",
        F.col("_first.t").alias("first_order_at"),
        month_start(F.col("_first.t")).alias("first_month"),
        F.col("_first.company_id").alias("first_company_id"),
        "orders", "active_months")


def approx_spend_quantiles(companies: DataFrame, orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order value per business type.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the work is one partial aggregate whatever the group sizes.
    """
    j = _distinct_joined(companies, orders).where(F.col("totalspend").isNotNull())
    agg = j.groupBy("business_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("totalspend", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("business_type", "orders",
                      F.col("_q")[0].cast("decimal(19,4)").alias("p50"),
                      F.col("_q")[1].cast("decimal(19,4)").alias("p90"))


def validate_orders(companies: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order row with the list of rules it breaks and a ``valid`` flag.

    Rules, in order: no_company, unknown_company, no_spend, no_user, repeat.
    A row is a repeat when it is a second or later copy of an identical row.
    Copies are told apart by a row id; the first id of each group of
    identical rows comes from a partial aggregate, so a group holding a
    large share of all rows is never sorted in one task.
    """
    ids = companies.select(F.col("id").alias("_cid")).distinct()
    rows = orders.select(*ORDER_COLUMNS).withColumn("_rid", F.monotonically_increasing_id())
    firsts = rows.groupBy(*ORDER_COLUMNS).agg(F.min("_rid").alias("_first"))
    firsts = firsts.select(*[F.col(c).alias(f"_k_{c}") for c in ORDER_COLUMNS], "_first")
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in ORDER_COLUMNS]
    marked = (rows.join(firsts, same, "inner")
                  .select(*ORDER_COLUMNS, (F.col("_rid") != F.col("_first")).alias("_repeat")))
    checked = marked.join(ids, marked["company_id"] == ids["_cid"], "left")
    reasons = F.filter(F.array(
        F.when(F.col("company_id").isNull(), F.lit("no_company")),
        F.when(F.col("company_id").isNotNull() & F.col("_cid").isNull(), F.lit("unknown_company")),
        F.when(F.col("totalspend").isNull(), F.lit("no_spend")),
        F.when(F.col("userid").isNull(), F.lit("no_user")),
        F.when(F.col("_repeat"), F.lit("repeat"))), lambda r: r.isNotNull())
    return checked.select(*ORDER_COLUMNS, reasons.alias("reasons")).withColumn(
        "valid", F.size("reasons") == 0)


def build_vertical_tables(companies: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    """Write the unified table partitioned by business type and read it back.

    One write produces every vertical: ``<path>/business_type=<t>`` holds
    exactly the unified rows of type ``t`` (NULL types go to Spark's
    default partition and so appear only in the unified table).  Reading a
    vertical is a partition-pruned scan; a rerun replaces everything.
    """
    write_table(unified_orders(companies, orders), path, partition_by=["business_type"])
    return read_unified(orders.sparkSession, path)


def read_unified(spark: SparkSession, path: str) -> DataFrame:
    """The unified table written by ``build_vertical_tables``, columns in order; it may hold no rows."""
    return spark.read.schema(UNIFIED_SCHEMA).parquet(path).select(*UNIFIED_COLUMNS)


def read_vertical(spark: SparkSession, path: str, business_type: int) -> DataFrame:
    """One business type's table: a pruned read of the unified table."""
    return read_unified(spark, path).where(F.col("business_type") == business_type)


def bucketed_orders(companies: DataFrame, orders: DataFrame, path: str, name: str, buckets: int = 64) -> DataFrame:
    """The unified table joined from buckets stored under ``path``, as tables ``name``_companies and ``name``_orders.

    Once stored, the tables join on the company in every later job without
    moving a row between executors. Orders of no known company are stored too.
    """
    return unified_orders(write_buckets(companies, f"{name}_companies", "id", buckets, f"{path}/companies"),
                          write_buckets(orders, f"{name}_orders", "company_id", buckets, f"{path}/orders"))


def publish_validated_orders(companies: DataFrame, orders: DataFrame, orders_path: str,
                             quarantine_path: str) -> DataFrame:
    """Write valid rows to the order table and the rest, with reasons, to quarantine.

    The validated rows are checkpointed once so both writes see the same
    marking of repeated copies; reruns replace both tables.  Returns both
    tables read back as one frame in the validation layout.
    """
    spark = orders.sparkSession
    checkpoint_root(spark)
    checked = validate_orders(companies, orders).checkpoint(eager=True)
    write_table(checked.where("valid").select(*ORDER_COLUMNS), orders_path)
    write_table(checked.where("NOT valid"), quarantine_path)
    valid = spark.read.parquet(orders_path).select(
        *ORDER_COLUMNS, F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("valid"))
    return valid.unionByName(spark.read.parquet(quarantine_path))


def merge_orders(current: DataFrame | None, batch: DataFrame, companies: DataFrame) -> DataFrame:
    """Upsert a batch of orders into unified rows, keyed by orderid.

    Batch rows are joined to their company and reduced to one row per
    orderid; current rows whose orderid is in the batch are replaced, the
    others kept, so replaying a batch gives the same rows.  Only the batch
    is shuffled: its order ids meet the current rows in an anti-join that
    the planner broadcasts while the batch is small.
    """
    incoming = unified_orders(companies, batch).dropDuplicates(["orderid"])
    if current is None:
        return incoming
    kept = current.join(incoming.select("orderid"), "orderid", "left_anti").select(*UNIFIED_COLUMNS)
    return kept.unionByName(incoming)


MERGE_PARTITION = "order_month"


def merge_into_table(target: str, batch: DataFrame, companies: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the month-partitioned unified table at ``target``.

    Only the months the batch touches are rewritten: their current rows and
    the batch are merged and swapped in with dynamic partition overwrite.  A completed
    order's rows are identical wherever they repeat, so an orderid never
    moves between months and untouched months need no change.  Work is
    proportional to the batch and its months, not to the whole table.
    """
    spark = batch.sparkSession
    month = month_start("date_completed_localtime")
    current = None
    if path_exists(spark, target):
        # One date per month of the batch, as literals, so that the scan lists no other partition.
        touched = [r[0] for r in batch.select(month).distinct().collect()]
        current = _read_merged_months(spark, target).where(F.col(MERGE_PARTITION).isin(touched)).select(*UNIFIED_COLUMNS)
    merged = merge_orders(current, batch, companies).withColumn(MERGE_PARTITION, month)
    # Dynamic partition overwrite writes into Spark's own staging folder and
    # swaps the touched months in at job commit, after every read of them
    # has finished; a failed job leaves the table as it was.
    (merged.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(MERGE_PARTITION).parquet(target))
    return read_merged(spark, target)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The merged unified table, seven columns; it may hold no rows."""
    return _read_merged_months(spark, target).select(*UNIFIED_COLUMNS)


def _read_merged_months(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(f"{UNIFIED_SCHEMA}, {MERGE_PARTITION} DATE").parquet(target)


# ---------------------------------------------------------------- jobs

def run_cohort_retention(spark: SparkSession, folder: str, business_type: int = 1) -> DataFrame:
    return cohort_retention(read_table(spark, folder, "companies"),
                            read_table(spark, folder, "shop_orders"), business_type)


def run_cohort_retention_by_vertical(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention_by_vertical(read_table(spark, folder, "companies"),
                                        read_table(spark, folder, "shop_orders"))


def run_approx_cohort_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx_cohort_users(read_table(spark, folder, "companies"),
                               read_table(spark, folder, "shop_orders"))


def run_cohort_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_revenue_retention(read_table(spark, folder, "companies"), read_table(spark, folder, "shop_orders"))


def run_duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_order_ids(read_table(spark, folder, "shop_orders"))


def run_company_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return company_order_summary(read_table(spark, folder, "companies"),
                                 read_table(spark, folder, "shop_orders"))


def run_company_buyer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return company_buyer_overlap(read_table(spark, folder, "companies"),
                                 read_table(spark, folder, "shop_orders"))


def run_monthly_spend_by_vertical(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_spend_by_vertical(read_table(spark, folder, "companies"),
                                     read_table(spark, folder, "shop_orders"))


def run_user_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return user_first_purchase(read_table(spark, folder, "shop_orders"))


def run_build_vertical_tables(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    return build_vertical_tables(read_table(spark, folder, "companies"), read_table(spark, folder, "shop_orders"),
                                 path or scratch_path(spark, "unified_orders"))


def run_bucketed_orders(spark: SparkSession, folder: str, path: str | None = None, name: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "buckets")
    return bucketed_orders(read_table(spark, folder, "companies"), read_table(spark, folder, "shop_orders"), path,
                           name or path.rsplit("/", 1)[-1].replace("-", "_"))


def run_validate_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "validated_orders")
    return publish_validated_orders(read_table(spark, folder, "companies"), read_table(spark, folder, "shop_orders"),
                                    f"{root}/orders", f"{root}/quarantine")


def run_approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_spend_quantiles(read_table(spark, folder, "companies"),
                                  read_table(spark, folder, "shop_orders"))


# ---------------------------------------------------------------- DuckDB statements the tests compare with
# Independent DuckDB statements over the same tables, used by the tests.

COHORT_RETENTION_SQL = """
WITH o AS (
  SELECT s.userid, date_trunc('month', s.date_completed_localtime)::DATE AS m
  FROM shop_orders s JOIN companies c ON s.company_id = c.id
  WHERE c.business_type = 1 AND s.userid IS NOT NULL),
f AS (SELECT userid, min(m) AS cohort FROM o GROUP BY userid),
cells AS (
  SELECT f.cohort, (year(o.m) - year(f.cohort)) * 12 + month(o.m) - month(f.cohort) AS rm,
         count(DISTINCT o.userid) AS users
  FROM o JOIN f USING (userid) GROUP BY 1, 2)
SELECT strftime(cohort, '%m-%Y') AS month, cohort AS cohort_start, rm::INT AS retention_month,
       users::BIGINT AS users,
       round(users * 100.0 / max(CASE WHEN rm = 0 THEN users END) OVER (PARTITION BY cohort))::INT
         AS retention_pct
FROM cells ORDER BY cohort_start, retention_month
"""

COHORT_RETENTION_BY_VERTICAL_SQL = """
WITH o AS (
  SELECT c.business_type, s.userid, date_trunc('month', s.date_completed_localtime)::DATE AS m
  FROM shop_orders s JOIN companies c ON s.company_id = c.id
  WHERE c.business_type IS NOT NULL AND s.userid IS NOT NULL),
f AS (SELECT business_type, userid, min(m) AS cohort FROM o GROUP BY 1, 2),
cells AS (
  SELECT o.business_type, f.cohort,
         (year(o.m) - year(f.cohort)) * 12 + month(o.m) - month(f.cohort) AS rm,
         count(DISTINCT o.userid) AS users
  FROM o JOIN f USING (business_type, userid) GROUP BY 1, 2, 3)
SELECT business_type, strftime(cohort, '%m-%Y') AS month, cohort AS cohort_start,
       rm::INT AS retention_month, users::BIGINT AS users,
       round(users * 100.0 / max(CASE WHEN rm = 0 THEN users END)
             OVER (PARTITION BY business_type, cohort))::INT AS retention_pct
FROM cells ORDER BY business_type, cohort_start, retention_month
"""

COHORT_REVENUE_RETENTION_SQL = """
WITH o AS (
  SELECT c.business_type, s.userid, s.totalspend, date_trunc('month', s.date_completed_localtime)::DATE AS m
  FROM (SELECT DISTINCT * FROM shop_orders) s JOIN companies c ON s.company_id = c.id
  WHERE c.business_type IS NOT NULL AND s.userid IS NOT NULL),
f AS (SELECT business_type, userid, min(m) AS cohort FROM o GROUP BY 1, 2),
cells AS (
  SELECT o.business_type, f.cohort AS cohort_start,
         ((year(o.m) - year(f.cohort)) * 12 + month(o.m) - month(f.cohort))::INT AS retention_month,
         count(DISTINCT o.userid)::BIGINT AS users, sum(o.totalspend)::DECIMAL(29,4) AS spend
  FROM o JOIN f USING (business_type, userid) GROUP BY 1, 2, 3)
SELECT business_type, cohort_start, retention_month, users, spend,
       CASE WHEN b = 0 THEN NULL ELSE spend::DOUBLE / b::DOUBLE * 100 END AS spend_pct
FROM (SELECT *, max(CASE WHEN retention_month = 0 THEN spend END)
                  OVER (PARTITION BY business_type, cohort_start) AS b FROM cells)
"""

DUPLICATE_ORDER_IDS_SQL = """
SELECT orderid, count(*)::BIGINT AS occurrences
FROM shop_orders WHERE orderid IS NOT NULL GROUP BY orderid HAVING count(*) >= 2
"""

COMPANY_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT c.id, c.business_type, c.is_active,
       count(DISTINCT o.orderid)::BIGINT AS orders,
       sum(o.totalspend)::DECIMAL(29,4) AS total_spend,
       count(DISTINCT o.userid)::BIGINT AS buyers,
       min(o.date_completed_localtime) AS first_order,
       max(o.date_completed_localtime) AS last_order
FROM o JOIN companies c ON o.company_id = c.id
GROUP BY c.id, c.business_type, c.is_active
"""

COMPANY_BUYER_OVERLAP_SQL = """
WITH b AS (SELECT c.id, c.business_type, list(DISTINCT o.userid) AS users
           FROM companies c JOIN shop_orders o ON o.company_id = c.id WHERE o.userid IS NOT NULL GROUP BY ALL)
SELECT a.id AS company_a, b.id AS company_b, a.business_type AS type_a, b.business_type AS type_b,
       len(list_intersect(a.users, b.users))::BIGINT AS shared_buyers,
       len(a.users)::BIGINT AS buyers_a, len(b.users)::BIGINT AS buyers_b,
       len(list_intersect(a.users, b.users)) / len(list_distinct(a.users || b.users)) AS overlap
FROM b AS a JOIN b ON a.id < b.id WHERE len(list_intersect(a.users, b.users)) > 0
"""

MONTHLY_SPEND_BY_VERTICAL_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT c.business_type, date_trunc('month', o.date_completed_localtime)::DATE AS month_start,
       strftime(date_trunc('month', o.date_completed_localtime), '%m-%Y') AS month,
       count(DISTINCT o.orderid)::BIGINT AS orders,
       sum(o.totalspend)::DECIMAL(29,4) AS total_spend,
       count(DISTINCT o.userid)::BIGINT AS buyers
FROM o JOIN companies c ON o.company_id = c.id
GROUP BY 1, 2, 3
"""

BUILD_VERTICAL_TABLES_SQL = """
SELECT c.id, c.business_type, c.is_active, s.orderid, s.totalspend, s.date_completed_localtime, s.userid
FROM shop_orders s JOIN companies c ON s.company_id = c.id
"""

USER_FIRST_PURCHASE_SQL = """
WITH o AS (SELECT * FROM shop_orders WHERE userid IS NOT NULL),
f AS (SELECT userid, min(date_completed_localtime) AS first_order_at,
             count(DISTINCT orderid)::BIGINT AS orders,
             count(DISTINCT date_trunc('month', date_completed_localtime))::BIGINT AS active_months
      FROM o GROUP BY userid)
SELECT f.userid, f.first_order_at, date_trunc('month', f.first_order_at)::DATE AS first_month,
       (SELECT min(o.company_id) FROM o
        WHERE o.userid = f.userid AND o.date_completed_localtime = f.first_order_at) AS first_company_id,
       f.orders, f.active_months
FROM f
"""
