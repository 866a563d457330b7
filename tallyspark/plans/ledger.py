"""General-ledger reports of a care provider: receivable and revenue lines,
fiscal totals, vendor de-duplication, report names and duplicate audits.

Inputs: ``journal_entries`` (ledger lines; ``invoice_number`` is the batch),
``people``, ``claims`` and ``invoices`` (one row per invoice with its payer).
Account codes may carry trailing blanks and are compared with them removed.
Service-date bounds are written as plain comparisons on the timestamp column
so that Parquet row groups are skipped by the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, fiscal_year
from ..functions.money import signed_amount
from ..functions.text import code_suffix, display_name, short_name
from ..operators.relational import duplicate_keys, repeated_rows
from ..sources.tables import read_table

# Account codes: receivable lines and revenue lines.
RECEIVABLE_CODES = ("1210", "1290")
REVENUE_CODES = ("4010", "4020", "4030", "4040", "4050", "4060", "4070")
DEFAULT_SINCE = _dt.date(2016, 1, 1)

JOURNAL_COLUMNS = ["invoice_id", "people_id", "invoice_number", "gl_code", "account_description",
                   "je_num_short", "cost_center_code", "cost_center_description", "line_number",
                   "month_order", "year", "invoice_from_date", "month_end", "debit_amount", "credit_amount"]


def code_in(col: str, codes) -> Column:
    """Account code in the list once trailing blanks are removed."""
    return F.rtrim(F.col(col)).isin(*codes)


def served_since(since) -> Column:
    """Service date on or after ``since`` (NULL dates drop); pushable to the scan."""
    d = as_date(since)
    return F.col("invoice_from_date") >= F.lit(_dt.datetime(d.year, d.month, d.day))


def cost_center(col: str = "cost_center_code") -> Column:
    return F.replace(F.col(col), F.lit("-"), F.lit(""))


def journal_line_amounts(journal: DataFrame) -> DataFrame:
    """Signed amount, service date parts and fiscal years of every line."""
    service = F.to_date("invoice_from_date")
    return journal.select(
        "invoice_id", "line_number", "gl_code",
        signed_amount("debit_amount", "credit_amount").alias("gl_amount"),
        service.alias("service_date"), F.month(service).alias("serv_month"),
        F.year(service).alias("serv_year"), fiscal_year("invoice_from_date").alias("fy"),
        fiscal_year("month_end").alias("fy_je"))


def revenue_lines(journal: DataFrame, codes=REVENUE_CODES, since=DEFAULT_SINCE) -> DataFrame:
    """Distinct revenue lines since a date with cleaned cost centre and fiscal years."""
    rows = journal.where(served_since(since) & code_in("gl_code", codes))
    return rows.select(
        "invoice_id", "people_id", F.col("invoice_number").alias("batch"), "line_number", "gl_code",
        "account_description", cost_center().alias("cost_center"),
        code_suffix("cost_center_code").alias("dept"),
        F.col("cost_center_description").alias("program"),
        signed_amount("debit_amount", "credit_amount").alias("gl_amount"),
        F.to_date("invoice_from_date").alias("service_date"),
        fiscal_year("invoice_from_date").alias("fy"), fiscal_year("month_end").alias("fy_je"),
        F.col("month_order").alias("gl_month"), F.col("year").alias("gl_year")).distinct()


def fiscal_totals(journal: DataFrame) -> DataFrame:
    """Debit, credit and net per fiscal year and trimmed account code."""
    zero = F.lit(0).cast("decimal(19,4)")
    rows = journal.select(*JOURNAL_COLUMNS).distinct()
    agg = rows.groupBy(fiscal_year("invoice_from_date").alias("fy"), F.rtrim("gl_code").alias("code")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce("debit_amount", zero)).cast("decimal(29,4)").alias("total_debit"),
        F.sum(F.coalesce("credit_amount", zero)).cast("decimal(29,4)").alias("total_credit"))
    return agg.withColumn("net_amount", (F.col("total_debit") - F.col("total_credit")).cast("decimal(30,4)"))


def department_revenue(journal: DataFrame, codes=REVENUE_CODES) -> DataFrame:
    """Net revenue (credit minus debit) per department, year and GL month."""
    zero = F.lit(0).cast("decimal(19,4)")
    rows = journal.select(*JOURNAL_COLUMNS).distinct().where(code_in("gl_code", codes))
    return rows.groupBy(code_suffix("cost_center_code").alias("dept"), "year", "month_order").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce("credit_amount", zero) - F.coalesce("debit_amount", zero))
        .cast("decimal(30,4)").alias("revenue"))


def unbalanced_batches(journal: DataFrame) -> DataFrame:
    """Batches whose debits and credits do not net to zero.

    Identical exported lines count once.  One row per batch (invoice
    number) with a non-zero difference: lines, invoices, total debit and
    credit (NULL read as 0) and the difference, largest absolute first.
    """
    zero = F.lit(0).cast("decimal(19,4)")
    rows = journal.select(*JOURNAL_COLUMNS).distinct()
    agg = rows.groupBy("invoice_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_id").alias("invoices"),
        F.sum(F.coalesce("debit_amount", zero)).cast("decimal(29,4)").alias("total_debit"),
        F.sum(F.coalesce("credit_amount", zero)).cast("decimal(29,4)").alias("total_credit"))
    out = agg.withColumn("difference", (F.col("total_debit") - F.col("total_credit")).cast("decimal(30,4)"))
    return (out.where(F.col("difference") != 0)
               .select(F.col("invoice_number").alias("batch"), "lines", "invoices", "total_debit",
                       "total_credit", "difference")
               .orderBy(F.abs(F.col("difference")).desc(), "batch"))


def vendor_dedupe(invoices: DataFrame) -> DataFrame:
    """One row per (vendor, invoice number, units) with the greatest payer id."""
    return invoices.groupBy("vendor_name", "invoice_number", F.col("units").alias("vendor_units")).agg(
        F.max("payor_vendor_id").alias("payor_vendor_id"))


def people_names(people: DataFrame) -> DataFrame:
    return people.select("people_id",
                         display_name("last_name", "first_name", "middle_name").alias("display_name"),
                         short_name("last_name", "first_name").alias("short_name"))


def duplicate_medicaid_numbers(people: DataFrame) -> DataFrame:
    """Medicaid numbers held by two or more people, with their sorted ids.

    Holders are counted with a partial aggregate first; ids are gathered
    only for the numbers that repeat.
    """
    dups = duplicate_keys(people, ["medicaid_number"], "holders")
    ids = (people.join(dups.select("medicaid_number"), "medicaid_number", "left_semi")
                 .groupBy("medicaid_number")
                 .agg(F.array_sort(F.collect_list("people_id")).alias("people_ids")))
    return dups.join(ids, "medicaid_number").select("medicaid_number", "holders", "people_ids")


def repeated_journal_lines(journal: DataFrame) -> DataFrame:
    """Groups of identical journal lines with two or more copies."""
    groups = repeated_rows(journal.select(*JOURNAL_COLUMNS), "copies")
    return groups.select("invoice_id", "invoice_number", "line_number", "gl_code",
                         "debit_amount", "credit_amount", "copies")


def donor_summary(journal: DataFrame, people: DataFrame, claims: DataFrame,
                  codes=REVENUE_CODES, since=DEFAULT_SINCE) -> DataFrame:
    """Per (batch, agency id): the first and second donor entries in code order.

    Donors are revenue lines, once per claims row of their invoice (once if
    none), grouped by batch and the person's agency id.  Entries sort by
    (code, description, cost centre, program); repeats count: the second is
    the first again when it occurs twice, else the next one above it.  Lines
    are reduced to distinct entries with their counts, and each task passes
    on only its two lowest of a batch, so no batch is sorted in one task.
    """
    agency = people.select("people_id", "agency_id_no")
    claim_ids = claims.select(F.col("invoice_id"), F.lit(1).alias("_claim"))
    donors = (journal.where(served_since(since) & code_in("gl_code", codes))
                     .join(claim_ids, "invoice_id", "left")
                     .join(agency, "people_id", "left")
                     .where(F.col("agency_id_no").isNotNull())
                     .select(F.col("invoice_number").alias("batch"), "agency_id_no",
                             F.struct(F.rtrim("gl_code").alias("code"),
                                      F.col("account_description").alias("description"),
                                      F.col("cost_center_code").alias("cc"),
                                      F.col("cost_center_description").alias("program")).alias("e")))
    keys = ["batch", "agency_id_no"]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("e"))
    lowest = donors.groupBy(*keys, "e").agg(F.count(F.lit(1)).alias("_n")).withColumn("_place", place).where("_place <= 2")
    return (lowest.groupBy(*keys)
                  .agg(F.min("e").alias("e1"), F.max(F.when(F.col("_place") == 1, F.col("_n"))).alias("_n1"),
                       F.max(F.when(F.col("_place") == 2, F.col("e"))).alias("_above"))
                  .select(*keys, "e1", F.when(F.col("_n1") >= 2, F.col("e1")).otherwise(F.col("_above")).alias("e2")))


def receivable_donor_lookup(journal: DataFrame, people: DataFrame, claims: DataFrame,
                            receivable=RECEIVABLE_CODES, revenue=REVENUE_CODES,
                            since=DEFAULT_SINCE) -> DataFrame:
    """Receivable lines enriched from their batch's lowest revenue line."""
    agency = people.select("people_id", "agency_id_no")
    lines = (journal.where(served_since(since) & code_in("gl_code", receivable))
                    .join(agency, "people_id", "left"))
    donors = donor_summary(journal, people, claims, revenue, since)
    joined = lines.join(donors, (lines["invoice_number"] == donors["batch"])
                        & (lines["agency_id_no"] == donors["agency_id_no"]), "left")
    return joined.select(
        lines["invoice_id"], lines["people_id"], lines["invoice_number"].alias("batch"),
        lines["line_number"], lines["gl_code"],
        signed_amount(lines["debit_amount"], lines["credit_amount"]).alias("gl_amount"),
        F.to_date(lines["invoice_from_date"]).alias("service_date"), lines["agency_id_no"],
        F.col("e1.code").alias("donor_gl_code"), F.col("e1.description").alias("donor_account_description"),
        F.col("e2.code").alias("gl_code2"), F.col("e2.description").alias("account_description2"),
        cost_center("e1.cc").alias("cost_center"), code_suffix(F.col("e1.cc")).alias("dept"),
        F.col("e1.program").alias("program")).distinct()


EXTRACT_COLUMNS = ["people_id", "medicaid_number", "batch", "gl_code", "rev_gl", "account_description",
                   "rev_gl2", "account_description2", "je_num_short", "line_number", "cost_center",
                   "agency_id_no", "child", "dept", "program", "gl_month", "gl_year", "serv_month",
                   "serv_year", "gl_amount", "service_date", "proc_code", "units", "fy", "fy_je",
                   "plan_name", "vendor_name", "vendor_units"]


def ledger_extract(journal: DataFrame, people: DataFrame, claims: DataFrame, invoices: DataFrame,
                   receivable=RECEIVABLE_CODES, revenue=REVENUE_CODES, since=DEFAULT_SINCE) -> DataFrame:
    """The 28-column receivables-and-revenue extract, repeated rows once.

    Receivable and revenue lines pass the same left joins together, which keep every line and pick up the claim's
    procedure code and plan, the invoice's units, the person's medicaid and
    agency ids and report name, and every de-duplicated vendor row of the
    claim's invoice number.  Receivable lines take account, second account,
    cost centre, department and program from their batch's lowest revenue
    line for the same agency id; revenue lines use their own.
    """
    ppl = people.select("people_id", "medicaid_number", "agency_id_no",
                        display_name("last_name", "first_name", "middle_name").alias("child"))
    clm = claims.select("invoice_id", F.col("invoice_number").alias("_claim_batch"),
                        F.col("procedure_code").alias("proc_code"), "plan_name")
    inv = invoices.select("invoice_id", "units")
    vendors = vendor_dedupe(invoices).select(F.col("invoice_number").alias("_claim_batch"),
                                             "vendor_name", "vendor_units")

    # A line is taken once per list its code stands in.
    kinds = F.array_compact(F.array(F.when(code_in("gl_code", receivable), F.lit("receivable")),
                                    F.when(code_in("gl_code", revenue), F.lit("revenue"))))
    lines = (journal.where(served_since(since) & code_in("gl_code", [*receivable, *revenue]))
                    .withColumn("_kind", F.explode(kinds))
                    .join(clm, "invoice_id", "left")
                    .join(inv, "invoice_id", "left")
                    .join(ppl, "people_id", "left")
                    .join(vendors, "_claim_batch", "left"))
    donors = donor_summary(journal, people, claims, revenue, since).withColumnRenamed("agency_id_no", "_agency")
    lines = lines.join(donors, (F.col("_kind") == "receivable") & (F.col("invoice_number") == F.col("batch"))
                       & (F.col("agency_id_no") == F.col("_agency")), "left")

    def own_or_donor(own, donor: str) -> Column:
        return F.when(F.col("_kind") == "revenue", own).otherwise(F.col(donor))

    service, center = F.to_date("invoice_from_date"), own_or_donor(F.col("cost_center_code"), "e1.cc")
    values = {
        "batch": F.col("invoice_number"),
        "rev_gl": own_or_donor(F.col("gl_code"), "e1.code"),
        "account_description": own_or_donor(F.col("account_description"), "e1.description"),
        "rev_gl2": F.col("e2.code"), "account_description2": F.col("e2.description"),
        "program": own_or_donor(F.col("cost_center_description"), "e1.program"),
        "cost_center": cost_center("_center"), "dept": code_suffix("_center"),
        "gl_month": F.col("month_order"), "gl_year": F.col("year"),
        "serv_month": F.month(service), "serv_year": F.year(service),
        "gl_amount": signed_amount("debit_amount", "credit_amount"), "service_date": service,
        "fy": fiscal_year("invoice_from_date"), "fy_je": fiscal_year("month_end"),
    }
    return lines.withColumn("_center", center).select(
        *[values.get(c, F.col(c)).alias(c) for c in EXTRACT_COLUMNS]).distinct()


# ---------------------------------------------------------------- jobs

def _j(spark, folder):
    return read_table(spark, folder, "journal_entries")


def run_revenue_ledger_lines(spark, folder):
    return revenue_lines(_j(spark, folder))


def run_receivable_donor_lookup(spark, folder):
    return receivable_donor_lookup(_j(spark, folder), read_table(spark, folder, "people"),
                                   read_table(spark, folder, "claims"))


def run_unbalanced_ledger_batches(spark, folder):
    return unbalanced_batches(_j(spark, folder))


def run_invoice_vendor_dedupe(spark, folder):
    return vendor_dedupe(read_table(spark, folder, "invoices"))


def run_journal_line_amounts(spark, folder):
    return journal_line_amounts(_j(spark, folder))


def run_ledger_fiscal_totals(spark, folder):
    return fiscal_totals(_j(spark, folder))


def run_department_revenue_by_month(spark, folder):
    return department_revenue(_j(spark, folder))


def run_people_display_names(spark, folder):
    return people_names(read_table(spark, folder, "people"))


def run_duplicate_medicaid_numbers(spark, folder):
    return duplicate_medicaid_numbers(read_table(spark, folder, "people"))


def run_repeated_journal_lines(spark, folder):
    return repeated_journal_lines(_j(spark, folder))


def run_ledger_extract(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_extract(_j(spark, folder), read_table(spark, folder, "people"),
                          read_table(spark, folder, "claims"), read_table(spark, folder, "invoices"))


# ---------------------------------------------------------------- DuckDB statements the tests compare with

_AMOUNT_SQL = "(coalesce(debit_amount, 0) - coalesce(credit_amount, 0))::DECIMAL(21,4)"
_FY_SQL = "year(CAST(invoice_from_date AS DATE) + INTERVAL 6 MONTH)::INT"
_FYJE_SQL = "year(CAST(month_end AS DATE) + INTERVAL 6 MONTH)::INT"

REVENUE_LEDGER_LINES_SQL = f"""
SELECT DISTINCT invoice_id, people_id, invoice_number AS batch, line_number, gl_code, account_description,
  replace(cost_center_code, '-', '') AS cost_center, right(rtrim(cost_center_code), 3) AS dept,
  cost_center_description AS program, {_AMOUNT_SQL} AS gl_amount,
  CAST(invoice_from_date AS DATE) AS service_date, {_FY_SQL} AS fy, {_FYJE_SQL} AS fy_je,
  month_order AS gl_month, year AS gl_year
FROM journal_entries
WHERE rtrim(gl_code) IN ('4010', '4020', '4030', '4040', '4050', '4060', '4070')
  AND CAST(invoice_from_date AS DATE) >= DATE '2016-01-01'
"""

JOURNAL_LINE_AMOUNTS_SQL = f"""
SELECT invoice_id, line_number, gl_code, {_AMOUNT_SQL} AS gl_amount,
  CAST(invoice_from_date AS DATE) AS service_date, month(invoice_from_date)::INT AS serv_month,
  year(invoice_from_date)::INT AS serv_year, {_FY_SQL} AS fy, {_FYJE_SQL} AS fy_je
FROM journal_entries
"""

LEDGER_FISCAL_TOTALS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM journal_entries)
SELECT {_FY_SQL} AS fy, rtrim(gl_code) AS code, count(*)::BIGINT AS lines,
  sum(coalesce(debit_amount, 0))::DECIMAL(29,4) AS total_debit,
  sum(coalesce(credit_amount, 0))::DECIMAL(29,4) AS total_credit,
  (sum(coalesce(debit_amount, 0)) - sum(coalesce(credit_amount, 0)))::DECIMAL(30,4) AS net_amount
FROM d GROUP BY 1, 2
"""

DEPARTMENT_REVENUE_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM journal_entries)
SELECT right(rtrim(cost_center_code), 3) AS dept, year, month_order, count(*)::BIGINT AS lines,
  sum(coalesce(credit_amount, 0) - coalesce(debit_amount, 0))::DECIMAL(30,4) AS revenue
FROM d WHERE rtrim(gl_code) IN ('4010', '4020', '4030', '4040', '4050', '4060', '4070')
GROUP BY 1, 2, 3
"""

UNBALANCED_LEDGER_BATCHES_SQL = """
WITH d AS (SELECT DISTINCT * FROM journal_entries),
a AS (SELECT invoice_number AS batch, count(*)::BIGINT AS lines, count(DISTINCT invoice_id)::BIGINT AS invoices,
             sum(coalesce(debit_amount, 0))::DECIMAL(29,4) AS total_debit,
             sum(coalesce(credit_amount, 0))::DECIMAL(29,4) AS total_credit
      FROM d GROUP BY invoice_number)
SELECT *, (total_debit - total_credit)::DECIMAL(30,4) AS difference FROM a
WHERE total_debit <> total_credit ORDER BY abs(total_debit - total_credit) DESC, batch
"""

INVOICE_VENDOR_DEDUPE_SQL = """
SELECT vendor_name, invoice_number, units AS vendor_units, max(payor_vendor_id) AS payor_vendor_id
FROM invoices GROUP BY 1, 2, 3
"""

PEOPLE_DISPLAY_NAMES_SQL = """
SELECT people_id,
  trim(coalesce(last_name, '') || ', ' || coalesce(first_name, '') || ' ' || coalesce(middle_name, ''), ' ')
    AS display_name,
  CASE WHEN last_name IS NULL THEN 'NO DATA' ELSE last_name || ', ' || coalesce(first_name, '') END
    AS short_name
FROM people
"""

DUPLICATE_MEDICAID_NUMBERS_SQL = """
SELECT medicaid_number, count(*)::BIGINT AS holders, list_sort(list(people_id)) AS people_ids
FROM people WHERE medicaid_number IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

REPEATED_JOURNAL_LINES_SQL = """
SELECT invoice_id, invoice_number, line_number, gl_code, debit_amount, credit_amount, copies FROM (
  SELECT *, count(*)::BIGINT AS copies FROM journal_entries
  GROUP BY ALL HAVING count(*) >= 2)
"""

RECEIVABLE_DONOR_LOOKUP_SQL = f"""
WITH j AS (SELECT * FROM journal_entries WHERE CAST(invoice_from_date AS DATE) >= DATE '2016-01-01'),
d AS (
  SELECT j.invoice_number AS batch, p.agency_id_no, rtrim(j.gl_code) AS code, j.account_description AS description,
         j.cost_center_code AS cc, j.cost_center_description AS program
  FROM j LEFT JOIN claims c ON j.invoice_id = c.invoice_id
         LEFT JOIN people p ON j.people_id = p.people_id
  WHERE rtrim(j.gl_code) IN ('4010', '4020', '4030', '4040', '4050', '4060', '4070')
    AND p.agency_id_no IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY batch, agency_id_no
                                   ORDER BY code NULLS FIRST, description NULLS FIRST,
                                            cc NULLS FIRST, program NULLS FIRST) AS rn FROM d),
s AS (SELECT a.batch, a.agency_id_no, a.code, a.description, a.cc, a.program,
             b.code AS code2, b.description AS description2
      FROM r a LEFT JOIN r b ON a.batch = b.batch AND a.agency_id_no = b.agency_id_no AND b.rn = 2
      WHERE a.rn = 1)
SELECT DISTINCT j.invoice_id, j.people_id, j.invoice_number AS batch, j.line_number, j.gl_code,
  (coalesce(j.debit_amount, 0) - coalesce(j.credit_amount, 0))::DECIMAL(21,4) AS gl_amount,
  CAST(j.invoice_from_date AS DATE) AS service_date, p.agency_id_no,
  s.code AS donor_gl_code, s.description AS donor_account_description,
  s.code2 AS gl_code2, s.description2 AS account_description2,
  replace(s.cc, '-', '') AS cost_center, right(rtrim(s.cc), 3) AS dept, s.program
FROM j LEFT JOIN people p ON j.people_id = p.people_id
       LEFT JOIN s ON j.invoice_number = s.batch AND p.agency_id_no = s.agency_id_no
WHERE rtrim(j.gl_code) IN ('1210', '1290')
"""


# ---------------------------------------------------------------- receivables by age

def receivables_aging(journal: DataFrame, invoices: DataFrame, as_of=_dt.date(2021, 7, 1)) -> DataFrame:
    """What each payer still owes at ``as_of``, by the days since the earliest service of an invoice.

    Repeated ledger lines count once. Invoices without a known payer form a row
    of their own, and those without any date stand in ``undated``.
    """
    lines = journal.where(F.rtrim("gl_code").isin("1210", "1290")).distinct()
    owed = F.sum(F.coalesce("debit_amount", F.lit(0)) - F.coalesce("credit_amount", F.lit(0)))
    balances = lines.groupBy("invoice_id").agg(
        owed.alias("amount"), F.datediff(F.lit(as_of), F.to_date(F.min("invoice_from_date"))).alias("age"))
    joined = balances.join(invoices.select("invoice_id", "vendor_name"), "invoice_id", "left")

    def total(where: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("amount"))), F.lit(0)).cast("decimal(31,4)").alias(name)

    age = F.col("age")
    return joined.groupBy("vendor_name").agg(
        F.count_if(F.col("amount") != 0).alias("open_invoices"), total(F.lit(True), "balance"), total(age <= 30, "to_30"),
        total(age.between(31, 60), "to_60"), total(age.between(61, 90), "to_90"), total(age > 90, "over_90"),
        total(age.isNull(), "undated"))


def run_receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    return receivables_aging(read_table(spark, folder, "journal_entries"), read_table(spark, folder, "invoices"))


RECEIVABLES_AGING_SQL = """
WITH balances AS (
  SELECT invoice_id, sum(coalesce(debit_amount, 0) - coalesce(credit_amount, 0)) AS amount,
         date_diff('day', min(invoice_from_date)::DATE, DATE '2021-07-01') AS age
  FROM (SELECT DISTINCT * FROM journal_entries) WHERE rtrim(gl_code) IN ('1210', '1290') GROUP BY invoice_id)
SELECT vendor_name, count(*) FILTER (amount <> 0) AS open_invoices, sum(amount) AS balance,
       coalesce(sum(amount) FILTER (age <= 30), 0) AS to_30, coalesce(sum(amount) FILTER (age BETWEEN 31 AND 60), 0) AS to_60,
       coalesce(sum(amount) FILTER (age BETWEEN 61 AND 90), 0) AS to_90, coalesce(sum(amount) FILTER (age > 90), 0) AS over_90,
       coalesce(sum(amount) FILTER (age IS NULL), 0) AS undated
FROM balances LEFT JOIN invoices USING (invoice_id) GROUP BY vendor_name
"""


# ---------------------------------------------------------------- invoices on which the books disagree

def billing_reconciliation(journal: DataFrame, claims: DataFrame, invoices: DataFrame, codes=REVENUE_CODES) -> DataFrame:
    """Invoices missing in the ledger, the claims or the register, billed twice, or numbered differently.

    Each table is reduced to a row per invoice first, so the three meet in one
    small aggregate. ``revenue`` is what the ledger books for the invoice;
    identical exported lines count once. Largest revenue first.
    """
    def reduced(table: DataFrame, columns: list[str], **values: Column) -> DataFrame:
        return table.select(*columns).distinct().groupBy("invoice_id").agg(
            F.min("invoice_number").alias("lowest"), F.max("invoice_number").alias("highest"),
            *[value.alias(name) for name, value in values.items()])

    amount = F.coalesce("credit_amount", F.lit(0)) - F.coalesce("debit_amount", F.lit(0))
    parts = [reduced(journal, JOURNAL_COLUMNS, ledger=F.count(F.lit(1)), revenue=F.sum(F.when(code_in("gl_code", codes), amount))),
             reduced(claims, ["invoice_id", "invoice_number", "procedure_code", "plan_name"], claims=F.count(F.lit(1))),
             reduced(invoices, ["invoice_id", "invoice_number", "vendor_name"], register=F.count(F.lit(1)), vendor_name=F.max("vendor_name"))]
    together = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    found = together.groupBy("invoice_id").agg(
        F.max("vendor_name").alias("vendor_name"), F.coalesce(F.max("revenue"), F.lit(0)).cast("decimal(31,4)").alias("revenue"),
        F.array_compact(F.array(
            F.when(F.max("ledger").isNull(), "no_ledger"), F.when(F.max("claims").isNull(), "no_claim"),
            F.when(F.max("register").isNull(), "no_invoice"), F.when(F.max("claims") > 1, "several_claims"),
            F.when(F.min("lowest") != F.max("highest"), "number_differs"))).alias("findings"))
    return found.where(F.size("findings") > 0).select("invoice_id", "vendor_name", "findings", "revenue").orderBy(
        F.col("revenue").desc(), "invoice_id")


def run_billing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return billing_reconciliation(_j(spark, folder), read_table(spark, folder, "claims"), read_table(spark, folder, "invoices"))


BILLING_RECONCILIATION_SQL = """
WITH ids AS (SELECT invoice_id FROM journal_entries UNION SELECT invoice_id FROM claims UNION SELECT invoice_id FROM invoices),
numbers AS (
  SELECT invoice_id, count(DISTINCT invoice_number) AS numbers FROM (
    SELECT invoice_id, invoice_number FROM journal_entries UNION ALL SELECT invoice_id, invoice_number FROM claims
    UNION ALL SELECT invoice_id, invoice_number FROM invoices) GROUP BY invoice_id),
billed AS (SELECT invoice_id, count(*) AS claims FROM (SELECT DISTINCT * FROM claims) GROUP BY invoice_id),
booked AS (
  SELECT invoice_id, sum(CASE WHEN rtrim(gl_code) IN ('4010', '4020', '4030', '4040', '4050', '4060', '4070')
                              THEN coalesce(credit_amount, 0) - coalesce(debit_amount, 0) ELSE 0 END) AS revenue
  FROM (SELECT DISTINCT * FROM journal_entries) GROUP BY invoice_id),
judged AS (
  SELECT ids.invoice_id, (SELECT max(vendor_name) FROM invoices i WHERE i.invoice_id = ids.invoice_id) AS vendor_name,
    list_filter([CASE WHEN booked.invoice_id IS NULL THEN 'no_ledger' END, CASE WHEN billed.invoice_id IS NULL THEN 'no_claim' END,
                 CASE WHEN ids.invoice_id NOT IN (SELECT invoice_id FROM invoices) THEN 'no_invoice' END,
                 CASE WHEN claims > 1 THEN 'several_claims' END, CASE WHEN numbers > 1 THEN 'number_differs' END],
                lambda f: f IS NOT NULL) AS findings,
    coalesce(revenue, 0)::DECIMAL(31,4) AS revenue
  FROM ids LEFT JOIN booked USING (invoice_id) LEFT JOIN billed USING (invoice_id) JOIN numbers USING (invoice_id))
SELECT * FROM judged WHERE len(findings) > 0 ORDER BY revenue DESC, invoice_id
"""
