"""Gap-free global ids agree with a row_number() over one window, without using one partition."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators.ordering import sequential_ids


def test_sequential_ids_match_row_number(spark):
    rows = [(d % 17, f"c{(d * 7) % 23}", d) for d in range(2000)]
    df = spark.createDataFrame(rows, "k int, c string, v int").repartition(5)
    order = [F.col("k").asc_nulls_last(), F.col("c").asc_nulls_last(), F.col("v").asc_nulls_last()]
    got = sequential_ids(df, order[:2], order, "id", partitions=6)
    want = df.withColumn("id", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, got.select("k", "c", "v", "id").collect())) == sorted(
        map(tuple, want.select("k", "c", "v", "id").collect())
    )


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(i % 5, f"x{i % 3}") for i in range(300)]  # many identical rows
    df = spark.createDataFrame(rows, "a int, b string")
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    one = sequential_ids(df.repartition(1), order, order, "id", partitions=3).collect()
    many = sequential_ids(df.repartition(7), order, order, "id", partitions=9).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    assert sorted(r.id for r in one) == list(range(1, 301))


def test_one_large_day_is_spread_over_tasks(spark):
    rows = [(1, f"c{i}", i) for i in range(3000)] + [(2, "x", i) for i in range(30)]
    df = spark.createDataFrame(rows, "day int, city string, v int")
    order = [F.col(c).asc_nulls_last() for c in ["day", "city", "v"]]
    numbered = sequential_ids(df, order, order, "id", partitions=6)
    assert sorted(r.id for r in numbered.collect()) == list(range(1, 3031))
    written = spark.read.parquet(*numbered.inputFiles()).where("day = 1")
    assert written.select("_metadata.file_name").distinct().count() >= 5
