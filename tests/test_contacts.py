import pytest

from tallyspark.functions import text as T
from tallyspark.plans import contacts as K

from conftest import assert_matches_sql

CELL_SCHEMA = "record_id BIGINT, block INT, position INT, value STRING"


@pytest.mark.parametrize("job,sql,ordered", [
    (K.run_contact_field_extract, K.CONTACT_FIELD_EXTRACT_SQL, False),
    (K.run_last_token, K.LAST_TOKEN_SQL, False),
    (K.run_count_character, K.COUNT_CHARACTER_SQL, False),
    (K.run_measure_residue, K.MEASURE_RESIDUE_SQL, False),
    (K.run_area_measure_audit, K.AREA_MEASURE_AUDIT_SQL, True),
    (K.run_contact_block_stack, K.CONTACT_BLOCK_STACK_SQL, False),
])
def test_against_sql(spark, sf001, odd, job, sql, ordered):
    for folder in (sf001, odd):
        assert_matches_sql(job(spark, folder), folder, sql, ordered)


def test_field_extract_example(spark):
    cells = spark.createDataFrame([(1, 1, 1, "a@x"), (1, 1, 2, " b@y "), (1, 1, 3, "c"),
                                   (2, 1, 1, None)], CELL_SCHEMA)
    got = {r.record_id: (r.email, r.reference) for r in K.extract_fields(cells).collect()}
    assert got == {1: ("b@y", ""), 2: ("", "")}
    empty = K.extract_fields(cells, {"any": ""}).collect()
    assert {r.record_id: r.any for r in empty} == {1: "c", 2: ""}


def test_text_helpers(spark):
    df = spark.createDataFrame([("a;b;c",), ("a;b;",), ("a; b",), ("  ",), (None,), ("banana",)], "v STRING")
    got = [tuple(r) for r in df.select(T.last_token("v", ";"), T.count_character("v", "A"),
                                       T.last_token("v", "")).collect()]
    assert got == [("c", 1, "a;b;c"), ("", 1, "a;b;"), (" b", 1, "a; b"), ("", 0, ""), (None, 0, None),
                   ("banana", 3, "banana")]
    m = spark.createDataFrame([("1,200 sf",), ("1,200.5 sf approx;SF 3sm",), ("3.5 acres",)], "v STRING")
    assert [r[0] for r in m.select(T.measure_residue("v")).collect()] == ["", ".approxSFsm", "."]


def test_block_stack_law(spark, sf001):
    df = K.run_contact_block_stack(spark, sf001)
    rows = df.orderBy("stacked_row").collect()
    assert [r.stacked_row for r in rows] == list(range(1, len(rows) + 1))
    assert [(r.block, r.record_id) for r in rows] == sorted((r.block, r.record_id) for r in rows)
    assert len({len(r.cells) for r in rows}) == 1


def test_wide_row_marker_extraction(spark):
    df = spark.createDataFrame([("a@x", " b@y ", "c"), (None, "#12", "www.site")], "c1 STRING, c2 STRING, c3 STRING")
    got = [tuple(r) for r in df.select(T.last_with_marker(["c1", "c2", "c3"], "@"),
                                       T.last_with_marker(["c1", "c2", "c3"], "#"),
                                       T.last_with_marker(["c1", "c2", "c3"], "")).collect()]
    assert got == [("b@y", "", "c"), ("", "#12", "www.site")]
