import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import profiling
from tallyspark.plans import census as C
from tallyspark.functions.text import clean_label
from tallyspark.sources.tables import read_table

from conftest import assert_matches_sql


@pytest.mark.parametrize("job,sql,ordered", [
    (C.run_income_priors, C.INCOME_PRIORS_SQL, False),
    (C.run_income_likelihoods, C.INCOME_LIKELIHOODS_SQL, False),
    (C.run_income_bayes_scores, C.INCOME_BAYES_SCORES_SQL, False),
    (C.run_income_bayes_predictions, C.INCOME_BAYES_PREDICTIONS_SQL, False),
    (C.run_income_by_education, C.INCOME_BY_EDUCATION_SQL, True),
    (C.run_census_shape, C.CENSUS_SHAPE_SQL, False),
    (C.run_hours_segments, C.HOURS_SEGMENTS_SQL, False),
    (C.run_census_medians, C.CENSUS_MEDIANS_SQL, False),
    (C.run_census_means, C.CENSUS_MEANS_SQL, False),
    (C.run_census_modes, C.CENSUS_MODES_SQL, False),
    (C.run_census_value_counts, C.CENSUS_VALUE_COUNTS_SQL, True),
    (C.run_census_histograms, C.CENSUS_HISTOGRAMS_SQL, False),
])
def test_against_sql(spark, sf001, odd, job, sql, ordered):
    for folder in (sf001, odd):
        assert_matches_sql(job(spark, folder), folder, sql, ordered)


def test_small_profile(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "b"), (None, None)], "x INT, t STRING")
    counts = profiling.value_counts(df, ["x", "t"], ["x"])
    meds = {r.column_name: r.median for r in profiling.medians_from_counts(counts).collect()}
    assert meds == {"x": 2.5}
    modes = sorted((r.column_name, r.value) for r in profiling.modes_from_counts(counts).collect())
    assert modes == [("t", "a"), ("t", "b"), ("x", "1"), ("x", "2"), ("x", "3"), ("x", "4")]


def test_histogram_example(spark):
    df = spark.createDataFrame([(0,), (5,), (10,), (None,)], "x INT")
    got = [r["count"] for r in profiling.histograms(df, {"x": 5}).orderBy("bin").collect()]
    assert got == [1, 0, 1, 0, 1]
    const = spark.createDataFrame([(7,), (7,)], "x INT")
    rows = profiling.histograms(const, {"x": 2}).orderBy("bin").collect()
    assert [(r.lower, r.upper, r["count"]) for r in rows] == [(6.5, 7.0, 0), (7.0, 7.5, 2)]


def test_profile_matches_parts(spark, sf001):
    prof = {r.column_name: r for r in C.run_census_profile(spark, sf001).collect()}
    assert len(prof) == 15
    meds = {r.column_name: r.median for r in C.run_census_medians(spark, sf001).collect()}
    means = {r.column_name: r.mean for r in C.run_census_means(spark, sf001).collect()}
    modes = {}
    for r in C.run_census_modes(spark, sf001).collect():
        modes.setdefault(r.column_name, []).append(r.value)
    for name, row in prof.items():
        if name in C.NUMERIC_COLUMNS:
            assert row.median == pytest.approx(meds[name])
            assert row.mean == pytest.approx(means[name], rel=1e-12)
            assert row.modes == sorted(modes[name], key=float)
        else:
            assert row.median is None and row.mean is None
            assert row.modes == sorted(modes[name])


def test_priors_sum_and_likelihood_law(spark, sf001):
    pri = C.run_income_priors(spark, sf001)
    assert abs(sum(r.prior for r in pri.collect()) - 1) < 1e-12
    lk = C.run_income_likelihoods(spark, sf001)
    census = read_table(spark, sf001, "census")
    for r in lk.groupBy("feature", "income").agg(F.sum("likelihood").alias("s")).collect():
        assert r.s <= 1 + 1e-12


def test_approx_medians(spark, sf001):
    census = read_table(spark, sf001, "census")
    for r in C.run_approx_census_medians(spark, sf001).collect():
        vals = sorted(x[0] for x in census.where(F.col(r.column_name).isNotNull())
                      .select(r.column_name).collect())
        n = len(vals)
        assert r.n == n
        import math
        pos = math.ceil(n / 2)
        first = vals.index(r.approx_median) + 1
        last = n - vals[::-1].index(r.approx_median)
        assert first - 0.01 * n <= pos <= last + 0.01 * n


def test_export_indexed_csv_round_trip(spark, sf001, scratch):
    out = C.run_census_export_indexed_csv(spark, sf001, scratch + "/csv")
    census = C.with_country_blanks(read_table(spark, sf001, "census"))
    n = census.count()
    assert out.count() == n
    assert [r.idx for r in out.select("idx").orderBy("idx").collect()] == list(range(n))
    ordered = census.orderBy("row_id").drop("row_id").collect()
    back = out.orderBy("idx").drop("idx").collect()
    assert [tuple(r) for r in ordered] == [tuple(r) for r in back]
    files = sorted(glob.glob(scratch + "/csv/part-*.csv"))
    with open(files[0], newline="") as fh:
        header = next(csv.reader(fh))
    assert header[0] == "" and header[1:] == C.DATA_COLUMNS


def test_income_classifier_beats_baselines(spark, sf001):
    from tallyspark.operators import bayes
    census = read_table(spark, sf001, "census")
    pred = C.income_classifier(census)
    labelled = census.withColumn("label", clean_label("income"))
    test = labelled.where(F.col("row_id") % 5 == 0)
    assert pred.count() == test.count()
    assert pred.where("predicted IS NULL OR p_high < 0 OR p_high > 1").count() == 0
    assert pred.where("p_high > 0.5 AND predicted <> '>50K'").count() == 0
    j = pred.join(test.select("row_id", "label"), "row_id")
    acc = j.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).collect()[0][0]
    share = test.agg(F.avg((F.col("label") == ">50K").cast("double"))).collect()[0][0]
    assert acc >= max(share, 1 - share) + 0.05
    train = census.where(F.col("row_id") % 5 != 0)
    feats = C.bayes_features()
    s = bayes.score_rows(test, "row_id", "income", feats, bayes.class_priors(train, "income"),
                         bayes.class_likelihoods(train, "income", feats), {"lo": C.LOW, "hi": C.HIGH},
                         keep=["label"])
    nb = s.agg(F.avg(((F.when(F.col("hi") > F.col("lo"), ">50K").otherwise("<=50K")) == F.col("label"))
                     .cast("double"))).collect()[0][0]
    assert acc >= nb - 0.02


def test_profile_against_pandas(spark, sf001):
    import pandas as pd
    pdf = pd.read_parquet(os.path.join(sf001, "census.parquet"))
    pdf["native_country"] = pdf["native_country"].str.replace("-", " ", regex=False)
    meds = {r.column_name: r.median for r in C.run_census_medians(spark, sf001).collect()}
    means = {r.column_name: r.mean for r in C.run_census_means(spark, sf001).collect()}
    for col in C.NUMERIC_COLUMNS:
        values = pdf[col].dropna().astype(float)
        assert meds[col] == pytest.approx(values.median())
        assert means[col] == pytest.approx(values.mean(), rel=1e-12)
    modes = {}
    for r in C.run_census_modes(spark, sf001).collect():
        modes.setdefault(r.column_name, set()).add(r.value)
    for col in C.DATA_COLUMNS:
        want = {str(int(v)) if col in C.NUMERIC_COLUMNS else v for v in pdf[col].dropna().mode()}
        assert modes[col] == want, col


def test_histogram_counts_sum_to_non_null(spark, sf001):
    census = read_table(spark, sf001, "census")
    hist = C.run_census_histograms(spark, sf001)
    totals = {r.column_name: r.total for r in hist.groupBy("column_name").agg(F.sum("count").alias("total")).collect()}
    assert totals == {"age": census.where("age IS NOT NULL").count(),
                      "education_num": census.where("education_num IS NOT NULL").count()}
    bins = {r.column_name: r.n for r in hist.groupBy("column_name").count().withColumnRenamed("count", "n").collect()}
    assert bins == {"age": 15, "education_num": 10}


def test_training_rows_are_dealt_to_even_parts(spark):
    rows = spark.range(0, 10_000, 1, 1)
    sizes = C.in_even_parts(rows, "id", 1000).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 10 and max(r[1] for r in sizes) < 1300
    assert C.in_even_parts(rows, "id", 10_000) is rows
