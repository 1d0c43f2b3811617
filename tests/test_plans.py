"""Physical plans: calendars and dimensions broadcast, no fact-sized single-partition window, pushdown."""

from __future__ import annotations

from conftest import data_dir
from pyspark.sql import functions as F

from skyledger import session
from skyledger.operators import history, marts, staging, star, topk
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.bronze import read_holidays, read_table, read_weather
from skyledger.sources.landing import weather_payload_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_holiday_join_is_broadcast(spark):
    weather = read_weather(spark, data_dir("sf0.01"))
    holidays = read_holidays(spark, data_dir("sf0.01"))
    silver = star.holiday_enrichment(staging.stg_weather(weather), staging.stg_holidays(holidays))
    text = plan(silver)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_fact_rows_stay_in_place_when_joined_with_dimensions(spark):
    wh = Warehouse.from_dir(spark, data_dir("sf0.001"))
    text = plan(star.fact_rows(wh.silver, wh.dim_location, wh.dim_holiday))
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text and "hashpartitioning" not in text


def test_marts_have_no_single_partition_window(spark):
    wh = Warehouse.from_dir(spark, data_dir("sf0.01"))
    for build in marts.MARTS.values():
        text = plan(build(wh.fact))
        assert "SinglePartition" not in text


def test_per_city_top_k_limits_before_shuffle(spark):
    wh = Warehouse.from_dir(spark, data_dir("sf0.01"))
    assert "WindowGroupLimit" in plan(topk.wettest_holidays_per_city(wh.fact))


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = read_weather(spark, data_dir("sf0.01")).where("city = 'x'").select("time")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,x)]" in text
    assert "ReadSchema: struct<time:timestamp_ntz,city:string>" in text
    assert "temperature_2m_max" not in text


def test_a_task_reads_a_bounded_part_of_a_table(spark, tmp_path):
    weather = read_weather(spark, data_dir("sf0.001"))
    weather.repartition(6).write.parquet(str(tmp_path / "weather_obs.parquet"))
    name = "spark.sql.files.maxPartitionBytes"
    try:
        spark.conf.set(name, "128m")
        assert int(read_weather(spark, str(tmp_path)).sparkSession.conf.get(name)) == session.SCAN_BYTES
        spark.conf.set(name, "1k")  # a lower setting stays, and is enough for one file a task at most
        assert read_weather(spark, str(tmp_path)).rdd.getNumPartitions() >= 6
        assert spark.conf.get(name) == "1k"
    finally:
        spark.conf.unset(name)


def test_days_of_a_location_are_shuffled_once(spark):
    rows = history.readings(read_weather(spark, data_dir("sf0.001")), "_ingested_at", F.lit(None))
    text = plan(history.seasonal_year_anomalies(history.latest(rows)))
    assert text.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" not in text[text.index("Exchange hashpartitioning") :]


def test_landed_responses_are_spread_before_they_are_parsed(spark):
    text = plan(weather_payload_rows(read_table(spark, data_dir("sf0.001"), "weather_landing")))
    assert "Exchange hashpartitioning(response_id" in text[text.index("Generate inline") :]
