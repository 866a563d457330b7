"""Contact sheet clean-up: sort misaligned cells into fields, stack pasted
blocks, and audit area measures.

Input ``contact_cells (record_id, block, position, value)`` holds one row
per sheet cell; ``position`` counts from 1 within a record and ``block`` is
the pasted area the record came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import contains_marker, count_character, last_token, measure_residue
from ..operators.graph import components
from ..operators.numbering import number_rows
from ..sources.tables import read_table

# Markers of the extracted fields: e-mail, web address and '#' reference.
DEFAULT_MARKERS = {"email": "@", "web": "www.", "reference": "#"}

# Case-insensitive words that mark a cell as an area measure.
AREA_WORDS = ("sf", "sm", "acre", "hectare", "sq")


def extract_fields(cells: DataFrame, markers: dict[str, str] = DEFAULT_MARKERS) -> DataFrame:
    """Per record, the trimmed value of the last cell (by position) holding each marker.

    ``''`` when no cell holds it.  One grouped aggregate: for each marker the
    maximum of (position, trimmed value) over matching cells.
    """
    aggs = [F.max(F.when(contains_marker("value", m),
                         F.struct(F.col("position"), F.trim(F.col("value")).alias("v")))).alias(name)
            for name, m in markers.items()]
    per_record = cells.groupBy("record_id").agg(*aggs)
    return per_record.select("record_id",
                             *[F.coalesce(F.col(f"{n}.v"), F.lit("")).alias(n) for n in markers])


def stack_blocks(cells: DataFrame) -> DataFrame:
    """One sheet row per record, block after block, cells padded to the widest record.

    Rows are numbered 1..n by (block, record_id) without a single-task
    window.  The width is a one-row aggregate joined back on a constant key.
    """
    rows = cells.groupBy("record_id").agg(
        F.min("block").alias("block"),
        F.array_sort(F.collect_list(F.struct("position", "value"))).alias("_cells"))
    rows = rows.select("record_id", "block", F.transform("_cells", lambda c: c["value"]).alias("cells"))
    width = rows.agg(F.max(F.size("cells")).alias("_width")).withColumn("_k", F.lit(1))
    padded = (rows.withColumn("_k", F.lit(1)).join(F.broadcast(width), "_k")
                  .select("record_id", "block",
                          F.concat("cells", F.array_repeat(F.lit(None).cast("string"),
                                                           F.col("_width") - F.size("cells"))).alias("cells")))
    numbered = number_rows(padded, ["block", "record_id"], name="stacked_row")
    return numbered.select("stacked_row", "block", "record_id", "cells")


def last_tokens(cells: DataFrame, delimiter: str = ",") -> DataFrame:
    return cells.select("record_id", "position", "value", last_token("value", delimiter).alias("last_token"))


def character_counts(cells: DataFrame, char: str = "a") -> DataFrame:
    return cells.select("record_id", "position", "value", count_character("value", char).alias("occurrences"))


def measure_residues(cells: DataFrame) -> DataFrame:
    return cells.select("record_id", "position", "value", measure_residue("value").alias("residue"))


def area_measure_audit(cells: DataFrame) -> DataFrame:
    """Area cells (a digit and an area word) whose residue is not empty."""
    low = F.lower(F.col("value"))
    is_area = F.col("value").rlike("[0-9]") & F.greatest(*[low.contains(w) for w in AREA_WORDS])
    audited = (cells.where(is_area)
                    .select("record_id", "position", "value", measure_residue("value").alias("residue"))
                    .where(F.length("residue") > 0)
                    .distinct())
    return audited.orderBy("record_id", "position", "value")


# ---------------------------------------------------------------- jobs

def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contact_cells")


def run_contact_field_extract(spark, folder):
    return extract_fields(_cells(spark, folder))


def run_contact_block_stack(spark, folder):
    return stack_blocks(_cells(spark, folder))


def run_last_token(spark, folder):
    return last_tokens(_cells(spark, folder))


def run_count_character(spark, folder):
    return character_counts(_cells(spark, folder))


def run_measure_residue(spark, folder):
    return measure_residues(_cells(spark, folder))


def run_area_measure_audit(spark, folder):
    return area_measure_audit(_cells(spark, folder))


# ---------------------------------------------------------------- DuckDB statements the tests compare with

CONTACT_FIELD_EXTRACT_SQL = """
SELECT record_id,
  coalesce(list(trim(value) ORDER BY position DESC, trim(value) DESC)
           FILTER (WHERE contains(value, '@'))[1], '') AS email,
  coalesce(list(trim(value) ORDER BY position DESC, trim(value) DESC)
           FILTER (WHERE contains(value, 'www.'))[1], '') AS web,
  coalesce(list(trim(value) ORDER BY position DESC, trim(value) DESC)
           FILTER (WHERE contains(value, '#'))[1], '') AS reference
FROM contact_cells GROUP BY record_id
"""

LAST_TOKEN_SQL = """
SELECT record_id, position, value, string_split(trim(value), ',')[-1] AS last_token FROM contact_cells
"""

COUNT_CHARACTER_SQL = """
SELECT record_id, position, value,
  (length(coalesce(value, '')) - length(replace(replace(coalesce(value, ''), 'a', ''), 'A', '')))::INT
    AS occurrences
FROM contact_cells
"""

MEASURE_RESIDUE_SQL = """
SELECT record_id, position, value,
  regexp_replace(array_to_string(list_filter(string_split(replace(value, ' ', ';'), ';'),
                 lambda x: x NOT IN ('sf', 'sm', 'acres', 'hectares')), ''), '[;,0-9]', '', 'g') AS residue
FROM contact_cells
"""

AREA_MEASURE_AUDIT_SQL = """
WITH r AS (
  SELECT DISTINCT record_id, position, value,
    regexp_replace(array_to_string(list_filter(string_split(replace(value, ' ', ';'), ';'),
                   lambda x: x NOT IN ('sf', 'sm', 'acres', 'hectares')), ''), '[;,0-9]', '', 'g') AS residue
  FROM contact_cells
  WHERE regexp_matches(value, '[0-9]')
    AND (contains(lower(value), 'sf') OR contains(lower(value), 'sm') OR contains(lower(value), 'acre')
         OR contains(lower(value), 'hectare') OR contains(lower(value), 'sq')))
SELECT * FROM r WHERE length(residue) > 0 ORDER BY record_id, position, value
"""

CONTACT_BLOCK_STACK_SQL = """
WITH r AS (
  SELECT record_id, min(block) AS block, list(value ORDER BY position, value NULLS FIRST) AS cells
  FROM contact_cells GROUP BY record_id),
w AS (SELECT max(len(cells)) AS width FROM r)
SELECT row_number() OVER (ORDER BY block, record_id)::BIGINT AS stacked_row, block, record_id,
  list_concat(cells, list_resize([]::VARCHAR[], (SELECT width FROM w) - len(cells))) AS cells
FROM r
"""


# ---------------------------------------------------------------- directory

DIRECTORY_MARKERS = {"email": "@", "phone": "(", "web": "www.", "address": "Suite"}


def contact_directory(cells: DataFrame, default: str = "NO DATA") -> DataFrame:
    """One finished contact per record; the town is what follows the address's last comma.

    Missing and empty fields hold ``default``, and ``gaps`` counts them.
    """
    town = F.when(F.contains("address", F.lit(",")), F.trim(F.substring_index("address", ",", -1)))
    found = extract_fields(cells, DIRECTORY_MARKERS).withColumn("town", F.coalesce(town, F.lit("")))
    fields = [*DIRECTORY_MARKERS, "town"]
    gaps = sum((F.when(F.col(f) == "", 1).otherwise(0) for f in fields), F.lit(0))
    return found.select("record_id", *[F.when(F.col(f) == "", F.lit(default)).otherwise(F.col(f)).alias(f) for f in fields],
                        gaps.cast("int").alias("gaps"))


def run_contact_directory(spark: SparkSession, folder: str) -> DataFrame:
    return contact_directory(read_table(spark, folder, "contact_cells"))


CONTACT_DIRECTORY_SQL = """
WITH fields AS (
  SELECT record_id,
         max((position, trim(value))) FILTER (contains(value, '@'))[2] AS email,
         max((position, trim(value))) FILTER (contains(value, '('))[2] AS phone,
         max((position, trim(value))) FILTER (contains(value, 'www.'))[2] AS web,
         max((position, trim(value))) FILTER (contains(value, 'Suite'))[2] AS address
  FROM contact_cells GROUP BY record_id),
towns AS (SELECT *, CASE WHEN contains(address, ',') THEN trim(split_part(address, ',', -1)) END AS town FROM fields)
SELECT record_id, coalesce(nullif(email, ''), 'NO DATA') AS email, coalesce(nullif(phone, ''), 'NO DATA') AS phone,
       coalesce(nullif(web, ''), 'NO DATA') AS web, coalesce(nullif(address, ''), 'NO DATA') AS address,
       coalesce(nullif(town, ''), 'NO DATA') AS town,
       (coalesce(email, '') = '')::INT + (coalesce(phone, '') = '')::INT + (coalesce(web, '') = '')::INT
       + (coalesce(address, '') = '')::INT + (coalesce(town, '') = '')::INT AS gaps
FROM towns
"""


# ---------------------------------------------------------------- records of one contact

def merged_contacts(cells: DataFrame) -> DataFrame:
    """Each record's contact: records that share an e-mail address or phone number, directly or through others.

    Addresses and numbers are compared without outer spaces and letter case. A
    contact is named by its smallest record. Every record is linked to the
    smallest one with the same value, so a value that very many records share
    costs one link each.
    """
    shared = F.col("value").contains("@") | F.col("value").contains("(")
    values = cells.where(shared).select("record_id", F.lower(F.trim("value")).alias("value"))
    lowest = values.groupBy("value").agg(F.min("record_id").alias("first"))
    groups = components(values.join(lowest, "value").select(F.col("record_id").alias("a"), F.col("first").alias("b")))
    records = cells.select("record_id").distinct().join(groups, F.col("record_id") == F.col("node"), "left").select(
        "record_id", F.coalesce("component", "record_id").alias("contact_id"))
    sizes = records.groupBy("contact_id").agg(F.count(F.lit(1)).alias("records"))
    return records.join(sizes, "contact_id").select("record_id", "contact_id", "records")


def run_contact_merge(spark: SparkSession, folder: str) -> DataFrame:
    return merged_contacts(read_table(spark, folder, "contact_cells"))


CONTACT_MERGE_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT record_id, lower(trim(value, ' ')) AS value FROM contact_cells WHERE value LIKE '%@%' OR value LIKE '%(%'),
neighbours AS (SELECT DISTINCT a.record_id AS a, b.record_id AS b FROM links a JOIN links b USING (value)),
reached AS (
  SELECT DISTINCT record_id AS a, record_id AS b FROM contact_cells
  UNION SELECT r.a, n.b FROM reached r JOIN neighbours n ON r.b = n.a)
SELECT a AS record_id, min(b) AS contact_id, count(*) AS records FROM reached GROUP BY a
"""
