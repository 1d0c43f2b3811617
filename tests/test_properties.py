"""Invariants of the reports over the regular and odd tables."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import insights, marts
from skyledger.plans.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fact(spark, request):
    return Warehouse.from_dir(spark, data_dir(request.param)).fact


def test_day_counts_sum_to_fact_rows(fact):
    n = fact.count()
    assert marts.mart_weather_summary(fact).agg(F.sum("num_days")).first()[0] == n
    assert marts.mart_yearly_climate_trends(fact).agg(F.sum("days_recorded")).first()[0] == n
    assert insights.pooled_rain_probability(fact).agg(F.sum("total_days")).first()[0] == n


def test_heavy_within_rainy_within_total(fact):
    bad = marts.mart_rain_probability(fact).where(
        (F.col("heavy_rain_days") > F.col("rainy_days")) | (F.col("rainy_days") > F.col("total_days"))
    )
    assert bad.count() == 0


def test_fact_ids_gap_free(fact):
    row = fact.agg(F.min("fact_id"), F.max("fact_id"), F.count_distinct("fact_id"), F.count(F.lit(1))).first()
    assert (row[0], row[1], row[2]) == (1, row[3], row[3])


def test_results_do_not_depend_on_partitioning(fact):
    one = marts.mart_weather_summary(fact.repartition(1)).collect()
    many = marts.mart_weather_summary(fact.repartition(13)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_extremes_per_city_match_a_window(fact):
    got = {(r.city, r.day_type): (r.top_5pct_hot_days, r.bottom_5pct_cold_days, r.total_days)
           for r in insights.extreme_temperature_days(fact, by=["city"]).collect()}
    ranked = fact.select(
        "city",
        insights.pooled_day_type().alias("day_type"),
        F.percent_rank()
        .over(Window.partitionBy("city").orderBy(F.col("temperature_2m_max").asc_nulls_last()))
        .alias("pr"),
    )
    want = {
        (r.city, r.day_type): (r.h, r.c, r.t)
        for r in ranked.groupBy("city", "day_type").agg(
            F.count_if(F.col("pr") >= 0.95).alias("h"), F.count_if(F.col("pr") <= 0.05).alias("c"),
            F.count(F.lit(1)).alias("t"),
        ).collect()
    }
    assert got == want


def test_city_rows_hold_the_values_of_the_city_maps(fact):
    from skyledger.operators import pivots

    yearly = marts.mart_yearly_climate_trends(fact)
    maps = pivots.pivot_yearly_temp_by_city(yearly).collect()
    rows = {(r.year, r.city): r.max_temp for r in pivots.yearly_by_city(yearly).collect()}
    assert rows == {(r.year, c): v for r in maps for c, v in r.max_temp_by_city.items()}
    cities = sorted({c for _, c in rows})[:2]
    named = pivots.pivot_yearly_temp_by_city(yearly, cities).collect()
    assert all(set(r.max_temp_by_city) <= set(cities) for r in named)


def test_rounded_per_city_top_k_keeps_the_ranking(fact):
    from skyledger.operators import topk

    exact = {(r.city, r.rank): r for r in topk.wettest_holidays_per_city(fact, k=5).collect()}
    rounded = {(r.city, r.rank): r for r in topk.wettest_holidays_per_city(fact, k=5, decimals=1).collect()}
    assert set(exact) == set(rounded)
    for key, r in rounded.items():
        e = exact[key]
        assert (r.date_key, r.holiday_name) == (e.date_key, e.holiday_name)
        if e.precipitation_sum is not None:
            assert abs(r.precipitation_sum - float(e.precipitation_sum)) <= 0.05 + 1e-9
