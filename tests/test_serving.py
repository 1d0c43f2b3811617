"""Serving: views and aliases answer parameterised SQL; report slices relabel mart columns."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir, rows_of
from pyspark.sql import functions as F

from skyledger.operators import marts
from skyledger.plans import jobs, serving
from skyledger.plans.warehouse import Warehouse


def test_views_and_bound_parameters(spark):
    folder = data_dir("sf0.01")
    out = jobs.gold_sql_views(spark, folder, min_days=100)
    wh = Warehouse.from_dir(spark, folder)
    summary = marts.mart_weather_summary(wh.fact)
    want = summary.where("num_days >= 100").select("city", "country_code", "day_type", "num_days", "avg_max_temp")
    assert rows_of(out.collect()) == rows_of(want.collect())
    for view in ["summary", "gold_mart_weather_summary", "fact_weather_holiday", "wettest_holidays"]:
        assert spark.table(view).count() > 0
    assert spark.table("per_holiday").count() == marts.mart_per_holiday(wh.fact).count()
    one = serving.query(spark, "SELECT count(*) AS n FROM summary WHERE city = :city", {"city": "no such city"})
    assert one.first().n == 0


def test_report_slice_labels_and_text_year(spark):
    wh = Warehouse.from_dir(spark, data_dir("sf0.01"))
    yearly = marts.mart_yearly_climate_trends(wh.fact)
    city = yearly.select(F.min("city")).first()[0]
    out = serving.report_slice(yearly, serving.YEARLY_PANEL, city)
    assert out.columns == list(serving.YEARLY_PANEL)
    assert dict(out.dtypes)["Year"] == "string"
    want = yearly.where(F.col("city") == city).select(
        F.col("year").cast("string"), "city", "country_code", "avg_max_temp", "total_precipitation"
    )
    assert rows_of(out.collect()) == rows_of(want.collect())


def test_holiday_ingest_stamps_every_parsed_row(spark):
    folder = data_dir("sf0.01")
    bronze = jobs.ingest_holiday_landing(spark, folder, run_ts=dt.datetime(2026, 2, 1, 6, 30, 0))
    parsed = jobs.holiday_payload_rows(spark, folder).drop("response_id")
    assert rows_of(bronze.drop("_source_system", "_batch_id", "_ingested_at").collect()) == rows_of(parsed.collect())
    lineage = {tuple(r) for r in bronze.select("_source_system", "_batch_id").distinct().collect()}
    assert lineage == {("holiday_api", "20260201_063000")}
