"""Census extract: profiling, naive Bayes income tables and an income classifier.

Input ``census`` holds one person per row with a unique ``row_id``, eight
categorical and six integer columns and the ``income`` label ('<=50K' or
'>50K', a few with a trailing '.').  Country names are reported with '-'
replaced by a blank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_label
from ..operators import bayes, profiling
from ..operators.relational import in_even_parts
from ..sources import csv as csv_source
from ..session import checkpoint_root, scratch_path
from ..sources.tables import read_table

DATA_COLUMNS = ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
                "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
                "hours_per_week", "native_country", "income"]
NUMERIC_COLUMNS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
LOW, HIGH = "<=50K", ">50K"
HOURS_PIVOT = 40


def with_country_blanks(census: DataFrame) -> DataFrame:
    """Replace every '-' in native_country by a blank."""
    return census.withColumn("native_country", F.replace(F.col("native_country"), F.lit("-"), F.lit(" ")))


def hours_segment(hours, pivot: int = HOURS_PIVOT):
    """'<40', '40' or '>40' around the pivot; NULL hours give NULL."""
    h = F.col(hours) if isinstance(hours, str) else hours
    return (F.when(h < pivot, F.lit(f"<{pivot}"))
             .when(h == pivot, F.lit(str(pivot)))
             .when(h > pivot, F.lit(f">{pivot}")))


def bayes_features(pivot: int = HOURS_PIVOT) -> dict:
    """Features of the income model: age as a category, education, sex, hours segment."""
    return {"age": "age", "education": "education", "sex": "sex",
            "hours_segment": hours_segment("hours_per_week", pivot)}


def hours_segments(census: DataFrame, pivot: int = HOURS_PIVOT) -> DataFrame:
    return census.select("row_id", "hours_per_week", hours_segment("hours_per_week", pivot).alias("segment"))


def income_priors(census: DataFrame) -> DataFrame:
    return bayes.class_priors(census, "income")


def income_likelihoods(census: DataFrame) -> DataFrame:
    return bayes.class_likelihoods(census, "income", bayes_features()).select(
        "feature", "income", "value", "rows", "likelihood")


def income_scores(census: DataFrame) -> DataFrame:
    """Unnormalised scores of every row for '<=50K' and '>50K'."""
    return bayes.score_rows(census, "row_id", "income", bayes_features(),
                            income_priors(census), income_likelihoods(census),
                            {"score_low": LOW, "score_high": HIGH}, keep=["income"])


def income_predictions(census: DataFrame) -> DataFrame:
    """Predicted class per row, the cleaned label and whether they agree."""
    s = income_scores(census)
    predicted = (F.when(F.col("score_low").isNull() | F.col("score_high").isNull(), F.lit(None).cast("string"))
                  .when(F.col("score_high") > F.col("score_low"), F.lit(HIGH))
                  .otherwise(F.lit(LOW)))
    out = s.select("row_id", predicted.alias("predicted"), clean_label("income").alias("label"))
    return out.withColumn("correct", F.col("predicted") == F.col("label"))


def income_by_education(census: DataFrame) -> DataFrame:
    """Rows, high earners and their share per education value."""
    high = F.sum(F.when(clean_label("income") == HIGH, 1).otherwise(0))
    agg = census.groupBy("education").agg(F.min("education_num").alias("education_num"),
                                          F.count(F.lit(1)).alias("rows"),
                                          high.cast("bigint").alias("high"))
    return (agg.select("education", "education_num", "rows", "high",
                       (F.col("high") / F.col("rows")).cast("double").alias("share"))
               .orderBy(F.col("education_num").asc_nulls_last(), F.col("education").asc_nulls_last()))


def _profile_counts(census: DataFrame) -> DataFrame:
    return profiling.value_counts(with_country_blanks(census), DATA_COLUMNS, NUMERIC_COLUMNS)


def census_modes(census: DataFrame) -> DataFrame:
    return profiling.modes_from_counts(_profile_counts(census)).select("column_name", "value", "count")


def census_medians(census: DataFrame) -> DataFrame:
    counts = profiling.value_counts(census, NUMERIC_COLUMNS, NUMERIC_COLUMNS)
    meds = profiling.medians_from_counts(counts)
    names = census.sparkSession.createDataFrame([(c,) for c in NUMERIC_COLUMNS], "column_name STRING")
    return names.join(meds, "column_name", "left").select("column_name", F.col("median").cast("double"))


def census_means(census: DataFrame) -> DataFrame:
    return profiling.column_means(census, NUMERIC_COLUMNS)


def census_profile(census: DataFrame) -> DataFrame:
    """One row per column: median and mean (numeric columns) and all tied modes.

    The per-column value counts are computed and checkpointed once; one
    aggregate over them gives mean and top count, a search by rank the
    median, and another pass the values at the top count.  Modes are sorted numerically
    for numeric columns, as text otherwise.
    """
    checkpoint_root(census.sparkSession)
    counts = _profile_counts(census).checkpoint(eager=True)
    numeric_count = F.when(F.col("num").isNotNull(), F.col("count"))
    stats = counts.groupBy("column_name").agg(
        F.try_divide(F.sum(F.col("num") * F.col("count")), F.sum(numeric_count)).alias("mean"),
        F.max("count").alias("_top"))
    modes = (counts.join(stats.select("column_name", "_top"), "column_name")
                   .where(F.col("count") == F.col("_top"))
                   .groupBy("column_name")
                   .agg(F.array_sort(F.collect_list(F.struct(F.col("num"), F.col("value")))).alias("_m"))
                   .select("column_name", F.transform("_m", lambda s: s["value"]).alias("modes")))
    names = census.sparkSession.createDataFrame([(c, i) for i, c in enumerate(DATA_COLUMNS)],
                                                "column_name STRING, _i INT")
    out = (names.join(stats, "column_name", "left").join(modes, "column_name", "left")
                .join(profiling.medians_from_counts(counts), "column_name", "left"))
    return out.orderBy("_i").select("column_name", F.col("median").cast("double"),
                                    F.col("mean").cast("double"), "modes")


def census_value_counts(census: DataFrame) -> DataFrame:
    counts = profiling.value_counts(with_country_blanks(census), ["workclass", "occupation", "native_country"])
    return profiling.ordered_counts(counts.select("column_name", "value", "count"))


def census_histograms(census: DataFrame) -> DataFrame:
    return profiling.histograms(census, {"age": 15, "education_num": 10})


def census_shape(census: DataFrame) -> DataFrame:
    return profiling.shape(census, columns=len(DATA_COLUMNS))


def approx_census_medians(census: DataFrame) -> DataFrame:
    return profiling.approx_medians(census, NUMERIC_COLUMNS)


def export_indexed_csv(census: DataFrame, path: str) -> DataFrame:
    """Write headered CSV with a leading unnamed 0-based index in row_id order.

    Numbering is distributed (range partitions plus per-partition offsets),
    and the files are written in index order.  Returns the files read back
    with ``idx`` and the census types.
    """
    csv_source.export_indexed_csv(with_country_blanks(census), ["row_id"], path, columns=DATA_COLUMNS)
    schema = "idx BIGINT, " + ", ".join(f"{c} {t}" for c, t in census_types(census))
    return (census.sparkSession.read.schema(schema)
            .option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", True).option("mode", "FAILFAST")
            .csv(path))


CATEGORICAL_COLUMNS = ["workclass", "education", "marital_status", "occupation", "relationship", "race",
                       "sex", "native_country"]


TRAINING_ROWS = 200_000     # rows of a training task, nearly 300 MB as the trees keep them


def income_classifier(census: DataFrame, test_every: int = 5, iterations: int = 15,
                      depth: int = 5, seed: int = 7) -> DataFrame:
    """Train gradient-boosted trees on the training rows and score the held-out rows.

    Rows whose row_id is divisible by ``test_every`` are held out; the rest
    train.  Categorical columns are one-hot encoded (unseen or NULL values
    get their own slot), numeric NULLs take the training median, so every
    held-out row gets a prediction.  Training and scoring run as Spark ML
    jobs over the partitions; nothing is gathered to the driver.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    labelled = census.withColumn("_y", (clean_label("income") == HIGH).cast("double"))
    held_out = F.col("row_id") % test_every == 0
    train, test = labelled.where(~held_out & F.col("income").isNotNull()), labelled.where(held_out)
    cats, nums = CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"_{c}_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"_{c}_i" for c in cats], outputCols=[f"_{c}_v" for c in cats],
                      handleInvalid="keep"),
        Imputer(inputCols=nums, outputCols=[f"_{c}_f" for c in nums], strategy="median"),
        VectorAssembler(inputCols=[f"_{c}_v" for c in cats] + [f"_{c}_f" for c in nums],
                        outputCol="_features", handleInvalid="keep"),
        GBTClassifier(labelCol="_y", featuresCol="_features", maxIter=iterations, maxDepth=depth, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(in_even_parts(train, "row_id", TRAINING_ROWS))
    scored = model.transform(test).withColumn("p_high", vector_to_array("probability")[1])
    return scored.select("row_id",
                         F.when(F.col("p_high") > 0.5, F.lit(HIGH)).otherwise(F.lit(LOW)).alias("predicted"),
                         F.col("p_high").cast("double").alias("p_high"))


def census_types(census: DataFrame) -> list[tuple[str, str]]:
    types = dict(census.dtypes)
    return [(c, types[c]) for c in DATA_COLUMNS]


# ---------------------------------------------------------------- jobs

def _census(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "census")


def run_income_priors(spark, folder):
    return income_priors(_census(spark, folder))


def run_income_likelihoods(spark, folder):
    return income_likelihoods(_census(spark, folder))


def run_income_bayes_scores(spark, folder):
    return income_scores(_census(spark, folder))


def run_income_bayes_predictions(spark, folder):
    return income_predictions(_census(spark, folder))


def run_income_by_education(spark, folder):
    return income_by_education(_census(spark, folder))


def run_census_profile(spark, folder):
    return census_profile(_census(spark, folder))


def run_census_shape(spark, folder):
    return census_shape(_census(spark, folder))


def run_census_value_counts(spark, folder):
    return census_value_counts(_census(spark, folder))


def run_census_medians(spark, folder):
    return census_medians(_census(spark, folder))


def run_census_modes(spark, folder):
    return census_modes(_census(spark, folder))


def run_census_means(spark, folder):
    return census_means(_census(spark, folder))


def run_census_histograms(spark, folder):
    return census_histograms(_census(spark, folder))


def run_hours_segments(spark, folder):
    return hours_segments(_census(spark, folder))


def run_approx_census_medians(spark, folder):
    return approx_census_medians(_census(spark, folder))


def run_income_classifier(spark, folder):
    return income_classifier(_census(spark, folder))


def run_census_export_indexed_csv(spark, folder, path: str | None = None):
    return export_indexed_csv(_census(spark, folder), path or scratch_path(spark, "census_csv"))


# ---------------------------------------------------------------- DuckDB statements the tests compare with

INCOME_PRIORS_SQL = """
SELECT income, count(*)::BIGINT AS rows, (count(*) / (SELECT count(*) FROM census))::DOUBLE AS prior
FROM census WHERE income IS NOT NULL GROUP BY income
"""

_FEATURES_SQL = """
f AS (
  SELECT income, 'age' AS feature, CAST(age AS VARCHAR) AS value FROM census
  UNION ALL SELECT income, 'education', education FROM census
  UNION ALL SELECT income, 'sex', sex FROM census
  UNION ALL SELECT income, 'hours_segment',
    CASE WHEN hours_per_week < 40 THEN '<40' WHEN hours_per_week = 40 THEN '40'
         WHEN hours_per_week > 40 THEN '>40' END FROM census),
c AS (SELECT income, count(*) AS n FROM census GROUP BY income),
l AS (
  SELECT f.feature, f.income, f.value, count(*)::BIGINT AS rows, (count(*) / any_value(c.n))::DOUBLE AS likelihood
  FROM f JOIN c ON f.income = c.income
  WHERE f.income IS NOT NULL AND f.value IS NOT NULL GROUP BY 1, 2, 3)
"""

INCOME_LIKELIHOODS_SQL = "WITH " + _FEATURES_SQL + "SELECT * FROM l"

_SCORES_SQL = _FEATURES_SQL + """,
p AS (SELECT income, count(*) / (SELECT count(*) FROM census) AS prior FROM census GROUP BY income),
r AS (
  SELECT row_id, income, CAST(age AS VARCHAR) AS a, education AS e, sex AS s,
    CASE WHEN hours_per_week < 40 THEN '<40' WHEN hours_per_week = 40 THEN '40'
         WHEN hours_per_week > 40 THEN '>40' END AS h
  FROM census),
s AS (
  SELECT r.row_id, r.income,
    CASE WHEN a IS NULL OR e IS NULL OR s IS NULL OR h IS NULL THEN NULL ELSE
      coalesce((SELECT prior FROM p WHERE p.income = '<=50K'), 0)
      * coalesce((SELECT likelihood FROM l WHERE feature = 'age' AND l.income = '<=50K' AND value = a), 0)
      * coalesce((SELECT likelihood FROM l WHERE feature = 'education' AND l.income = '<=50K' AND value = e), 0)
      * coalesce((SELECT likelihood FROM l WHERE feature = 'sex' AND l.income = '<=50K' AND value = s), 0)
      * coalesce((SELECT likelihood FROM l WHERE feature = 'hours_segment' AND l.income = '<=50K' AND value = h), 0)
    END::DOUBLE AS score_low,
    CASE WHEN a IS NULL OR e IS NULL OR s IS NULL OR h IS NULL THEN NULL ELSE
      coalesce((SELECT prior FROM p WHERE p.income = '>50K'), 0)
      * coalesce((SELECT likelihood FROM l WHERE feature = 'age' AND l.income = '>50K' AND value = a), 0)
      * coalesce((SELECT likelihood FROM l WHERE feature = 'education' AND l.income = '>50K' AND value = e), 0)
      * coalesce((SELECT likelihood FROM l WHERE feature = 'sex' AND l.income = '>50K' AND value = s), 0)
      * coalesce((SELECT likelihood FROM l WHERE feature = 'hours_segment' AND l.income = '>50K' AND value = h), 0)
    END::DOUBLE AS score_high
  FROM r)
"""

INCOME_BAYES_SCORES_SQL = "WITH " + _SCORES_SQL + "SELECT row_id, income, score_low, score_high FROM s"

INCOME_BAYES_PREDICTIONS_SQL = "WITH " + _SCORES_SQL + """,
q AS (SELECT row_id,
        CASE WHEN score_low IS NULL OR score_high IS NULL THEN NULL
             WHEN score_high > score_low THEN '>50K' ELSE '<=50K' END AS predicted,
        regexp_replace(trim(income), '\\.$', '') AS label FROM s)
SELECT row_id, predicted, label, predicted = label AS correct FROM q
"""

INCOME_BY_EDUCATION_SQL = """
SELECT education, min(education_num) AS education_num, count(*)::BIGINT AS rows,
  sum(CASE WHEN regexp_replace(trim(income), '\\.$', '') = '>50K' THEN 1 ELSE 0 END)::BIGINT AS high,
  (sum(CASE WHEN regexp_replace(trim(income), '\\.$', '') = '>50K' THEN 1 ELSE 0 END) / count(*))::DOUBLE AS share
FROM census GROUP BY education ORDER BY education_num NULLS LAST, education NULLS LAST
"""

CENSUS_SHAPE_SQL = "SELECT count(*)::BIGINT AS rows, 15 AS columns FROM census"

HOURS_SEGMENTS_SQL = """
SELECT row_id, hours_per_week,
  CASE WHEN hours_per_week < 40 THEN '<40' WHEN hours_per_week = 40 THEN '40'
       WHEN hours_per_week > 40 THEN '>40' END AS segment
FROM census
"""

_NUMERIC_UNPIVOT_SQL = """
v AS (
  SELECT 'age' AS column_name, age AS x FROM census
  UNION ALL SELECT 'fnlwgt', fnlwgt FROM census
  UNION ALL SELECT 'education_num', education_num FROM census
  UNION ALL SELECT 'capital_gain', capital_gain FROM census
  UNION ALL SELECT 'capital_loss', capital_loss FROM census
  UNION ALL SELECT 'hours_per_week', hours_per_week FROM census)
"""

CENSUS_MEDIANS_SQL = "WITH " + _NUMERIC_UNPIVOT_SQL + """
SELECT column_name, quantile_cont(x, 0.5)::DOUBLE AS median FROM v GROUP BY column_name
"""

CENSUS_MEANS_SQL = "WITH " + _NUMERIC_UNPIVOT_SQL + """
SELECT column_name, avg(x)::DOUBLE AS mean FROM v GROUP BY column_name
"""

_ALL_UNPIVOT_SQL = """
v AS (
  SELECT 'age' AS column_name, CAST(age AS VARCHAR) AS value FROM census
  UNION ALL SELECT 'workclass', workclass FROM census
  UNION ALL SELECT 'fnlwgt', CAST(fnlwgt AS VARCHAR) FROM census
  UNION ALL SELECT 'education', education FROM census
  UNION ALL SELECT 'education_num', CAST(education_num AS VARCHAR) FROM census
  UNION ALL SELECT 'marital_status', marital_status FROM census
  UNION ALL SELECT 'occupation', occupation FROM census
  UNION ALL SELECT 'relationship', relationship FROM census
  UNION ALL SELECT 'race', race FROM census
  UNION ALL SELECT 'sex', sex FROM census
  UNION ALL SELECT 'capital_gain', CAST(capital_gain AS VARCHAR) FROM census
  UNION ALL SELECT 'capital_loss', CAST(capital_loss AS VARCHAR) FROM census
  UNION ALL SELECT 'hours_per_week', CAST(hours_per_week AS VARCHAR) FROM census
  UNION ALL SELECT 'native_country', replace(native_country, '-', ' ') FROM census
  UNION ALL SELECT 'income', income FROM census),
cnt AS (SELECT column_name, value, count(*)::BIGINT AS count FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
"""

CENSUS_MODES_SQL = "WITH " + _ALL_UNPIVOT_SQL + """
SELECT column_name, value, count FROM cnt
WHERE count = (SELECT max(count) FROM cnt c2 WHERE c2.column_name = cnt.column_name)
"""

CENSUS_VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'workclass' AS column_name, workclass AS value FROM census
  UNION ALL SELECT 'occupation', occupation FROM census
  UNION ALL SELECT 'native_country', replace(native_country, '-', ' ') FROM census)
SELECT column_name, value, count(*)::BIGINT AS count FROM v WHERE value IS NOT NULL
GROUP BY 1, 2 ORDER BY column_name, count DESC, value
"""

CENSUS_HISTOGRAMS_SQL = """
WITH v AS (
  SELECT 'age' AS column_name, age::DOUBLE AS x, 15 AS k FROM census WHERE age IS NOT NULL
  UNION ALL SELECT 'education_num', education_num::DOUBLE, 10 FROM census WHERE education_num IS NOT NULL),
s0 AS (SELECT column_name, any_value(k) AS k, min(x) AS lo0, max(x) AS hi0 FROM v GROUP BY 1),
s AS (SELECT column_name, k,
        CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
        CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s0),
w AS (SELECT column_name, k, lo, (hi - lo) / k AS w FROM s),
b AS (SELECT v.column_name, least(floor((v.x - w.lo) / w.w) + 1, w.k)::INT AS bin, count(*) AS n
      FROM v JOIN w USING (column_name) GROUP BY 1, 2),
allb AS (SELECT column_name, lo, w, unnest(range(1, k + 1)) AS bin FROM w)
SELECT a.column_name, a.bin::INT AS bin, a.lo + (a.bin - 1) * a.w AS lower, a.lo + a.bin * a.w AS upper,
       coalesce(b.n, 0)::BIGINT AS count
FROM allb a LEFT JOIN b ON a.column_name = b.column_name AND a.bin = b.bin
"""
