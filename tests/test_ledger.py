import datetime as dt
from decimal import Decimal

import pytest

from tallyspark.functions import dates as D
from tallyspark.functions import money as M
from tallyspark.functions import text as T
from tallyspark.plans import ledger as G
from tallyspark.sources.tables import read_table

from conftest import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (G.run_revenue_ledger_lines, G.REVENUE_LEDGER_LINES_SQL),
    (G.run_journal_line_amounts, G.JOURNAL_LINE_AMOUNTS_SQL),
    (G.run_ledger_fiscal_totals, G.LEDGER_FISCAL_TOTALS_SQL),
    (G.run_department_revenue_by_month, G.DEPARTMENT_REVENUE_BY_MONTH_SQL),
    (G.run_invoice_vendor_dedupe, G.INVOICE_VENDOR_DEDUPE_SQL),
    (G.run_people_display_names, G.PEOPLE_DISPLAY_NAMES_SQL),
    (G.run_duplicate_medicaid_numbers, G.DUPLICATE_MEDICAID_NUMBERS_SQL),
    (G.run_repeated_journal_lines, G.REPEATED_JOURNAL_LINES_SQL),
    (G.run_receivable_donor_lookup, G.RECEIVABLE_DONOR_LOOKUP_SQL),
    (G.run_unbalanced_ledger_batches, G.UNBALANCED_LEDGER_BATCHES_SQL),
])
def test_against_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_matches_sql(job(spark, folder), folder, sql)


def test_amount_and_fiscal_year_examples(spark):
    df = spark.createDataFrame([(None, Decimal(5), dt.date(2020, 6, 30)), (Decimal(5), None, dt.date(2020, 7, 1)),
                                (None, None, None), (Decimal(7), Decimal(2), dt.date(2021, 1, 31))],
                               "d DECIMAL(19,4), c DECIMAL(19,4), s DATE")
    got = [tuple(r) for r in df.select(M.signed_amount("d", "c"), D.fiscal_year("s")).collect()]
    assert got == [(Decimal("-5.0000"), 2020), (Decimal("5.0000"), 2021), (Decimal("0.0000"), None),
                   (Decimal("5.0000"), 2021)]


def test_names_example(spark):
    df = spark.createDataFrame([("a", None, "m"), (None, None, None), (" Zoë ", "Ana", "")],
                               "l STRING, f STRING, m STRING")
    got = [tuple(r) for r in df.select(T.display_name("l", "f", "m"), T.short_name("l", "f")).collect()]
    assert got == [("a,  m", "a, "), (",", "NO DATA"), ("Zoë , Ana", " Zoë , Ana")]


def test_donor_second_entry_counts_repeats(spark):
    cols = ", ".join(f"{c} {t}" for c, t in read_table(spark, _folder(), "journal_entries").dtypes)

    def line(inv, code, desc):
        return (inv, "p1", "B1", code, desc, "je", "1cc-101", "prog", 1, 1, 2020,
                dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 31), Decimal(1), None)
    journal = spark.createDataFrame([line("i1", "1210", "ar"), line("i2", "4030", "c"),
                                     line("i3", "4010", "a"), line("i4", "4020", "b")], cols)
    people = spark.createDataFrame([("p1", None, "A1", "x", "y", None, None)],
                                   "people_id STRING, medicaid_number STRING, agency_id_no STRING, "
                                   "last_name STRING, first_name STRING, middle_name STRING, staff_id STRING")
    claims = spark.createDataFrame([("i3", "B1", "x", "p"), ("i3", "B1", "y", "p")],
                                   "invoice_id STRING, invoice_number STRING, procedure_code STRING, "
                                   "plan_name STRING")
    row = G.receivable_donor_lookup(journal, people, claims).collect()[0]
    assert (row.donor_gl_code, row.gl_code2, row.account_description2, row.dept) == ("4010", "4010", "a", "101")
    row = G.receivable_donor_lookup(journal, people, claims.limit(0)).collect()[0]
    assert (row.donor_gl_code, row.gl_code2, row.account_description2) == ("4010", "4020", "b")
    padded = spark.createDataFrame([line("i1", "1210 ", "ar"), line("i2", "4020 ", "b"), line("i3", "4010 ", "a")], cols)
    row = G.receivable_donor_lookup(padded, people, claims.limit(0)).collect()[0]
    assert (row.gl_code, row.donor_gl_code, row.gl_code2) == ("1210 ", "4010", "4020")


def _folder():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_ledger_extract_shape(spark, sf001):
    df = G.run_ledger_extract(spark, sf001)
    assert len(df.columns) == 28
    lines = read_table(spark, sf001, "journal_entries").where(
        G.served_since(G.DEFAULT_SINCE) & G.code_in("gl_code", G.RECEIVABLE_CODES + G.REVENUE_CODES))
    assert df.select("batch", "line_number", "gl_code").distinct().count() == \
        lines.select("invoice_number", "line_number", "gl_code").distinct().count()
    assert df.where("rev_gl2 IS NOT NULL AND gl_code = rev_gl").count() == 0


def test_ledger_extract_values(spark):
    """A receivable line takes donor, claim and vendor values; a revenue line keeps its own account."""
    cols = ", ".join(f"{c} {t}" for c, t in read_table(spark, _folder(), "journal_entries").dtypes)
    kinds = {t: ", ".join(f"{c} {k}" for c, k in read_table(spark, _folder(), t).dtypes) for t in ("people", "claims", "invoices")}

    def frame(table, *rows):
        names = [c.split()[0] for c in kinds[table].split(", ")]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], kinds[table])

    def line(inv, code, desc, center):
        return (inv, "p1", "B1", code, desc, "je", center, "prog " + center, 1, 1, 2020,
                dt.datetime(2020, 7, 1), dt.datetime(2020, 7, 31), Decimal(9), Decimal(2))
    journal = spark.createDataFrame([line("i1", "1210", "ar", "1cc-900"), line("i2", "4030", "c", "1cc-103"),
                                     line("i3", "4010", "a", "1cc-101")], cols)
    people = frame("people", {"people_id": "p1", "agency_id_no": "A1", "medicaid_number": "M1", "last_name": "x", "first_name": "y"})
    claims = frame("claims", {"invoice_id": "i1", "invoice_number": "V1", "procedure_code": "H1", "plan_name": "plan"})
    invoices = frame("invoices", {"invoice_id": "i1", "invoice_number": "V1", "vendor_name": "payer", "units": None})
    rows = {r.gl_code: r for r in G.ledger_extract(journal, people, claims, invoices).collect()}
    assert len(rows) == 3
    ar, own = rows["1210"], rows["4030"]
    assert (ar.rev_gl, ar.account_description, ar.rev_gl2, ar.account_description2) == ("4010", "a", "4030", "c")
    assert (ar.dept, ar.program, ar.proc_code, ar.plan_name, ar.vendor_name) == ("101", "prog 1cc-101", "H1", "plan", "payer")
    assert (ar.medicaid_number, ar.gl_amount, ar.fy, ar.serv_month) == ("M1", Decimal("7.0000"), 2021, 7)
    assert (own.rev_gl, own.account_description, own.rev_gl2, own.dept, own.vendor_name) == ("4030", "c", None, "103", None)
    alone = G.ledger_extract(journal.where("gl_code = '1210'"), people, claims, invoices).collect()[0]
    assert (alone.agency_id_no, alone.rev_gl, alone.dept) == ("A1", None, None)
