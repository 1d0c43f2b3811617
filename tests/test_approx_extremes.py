"""The approximate extreme-temperature counts stay within the stated rank tolerance of the exact ranks."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import insights
from skyledger.plans.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_within_bounds(spark, folder):
    fact = Warehouse.from_dir(spark, data_dir(folder)).fact
    approx = {r.day_type: r for r in insights.approx_extreme_temperature_days(fact).collect()}
    # Brute force: the exact percent rank of every row from a window over the whole fact.
    ranked = fact.select(
        insights.pooled_day_type().alias("day_type"),
        F.percent_rank().over(Window.orderBy(F.col("temperature_2m_max").asc_nulls_last())).alias("pr"),
    )
    bounds = ranked.groupBy("day_type").agg(
        F.count_if(F.col("pr") >= 0.951).alias("hot_lo"),
        F.count_if(F.col("pr") >= 0.949).alias("hot_hi"),
        F.count_if(F.col("pr") <= 0.049).alias("cold_lo"),
        F.count_if(F.col("pr") <= 0.051).alias("cold_hi"),
        F.count(F.lit(1)).alias("total"),
    )
    for b in bounds.collect():
        a = approx[b.day_type]
        assert b.hot_lo <= a.top_5pct_hot_days <= b.hot_hi
        assert b.cold_lo <= a.bottom_5pct_cold_days <= b.cold_hi
        assert a.total_days == b.total


def test_single_row(spark):
    one = spark.createDataFrame([(1, 3.5)], "holiday_id int, temperature_2m_max double").withColumn(
        "temperature_2m_max", F.col("temperature_2m_max").cast("decimal(5,2)")
    )
    exact = insights.extreme_temperature_days(one).collect()[0]
    approx = insights.approx_extreme_temperature_days(one).collect()[0]
    assert (exact.top_5pct_hot_days, exact.bottom_5pct_cold_days) == (0, 1)
    assert (approx.top_5pct_hot_days, approx.bottom_5pct_cold_days) == (0, 1)
