import datetime as dt

from pyspark.sql import functions as F

from tallyspark.operators.numbering import number_rows


def test_number_rows_matches_sorted_order(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("k", (F.col("id") * 7919) % 1000)
    rows = number_rows(df, ["k"], "n", partitions=5).collect()
    assert sorted((r.k, r.n) for r in rows) == [(k, k + 1) for k in range(1000)]
