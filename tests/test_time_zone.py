"""Results do not depend on the session time zone: days and load times are naive values."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir, rows_of

from skyledger.plans import jobs


def test_same_results_in_another_time_zone(spark):
    folder = data_dir("sf0.001")
    run_ts = dt.datetime(2026, 2, 8, 6, 0, 0)
    as_of = dt.datetime(2026, 2, 8)
    base = {
        "rows": rows_of(jobs.weather_payload_rows(spark, folder).collect()),
        "fresh": rows_of(jobs.source_freshness(spark, folder, as_of=as_of).collect()),
        "bronze": rows_of(jobs.ingest_holiday_landing(spark, folder, run_ts=run_ts).collect()),
        "dates": rows_of(jobs.dim_date(spark, folder).collect()),
    }
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = {
            "rows": rows_of(jobs.weather_payload_rows(spark, folder).collect()),
            "fresh": rows_of(jobs.source_freshness(spark, folder, as_of=as_of).collect()),
            "bronze": rows_of(jobs.ingest_holiday_landing(spark, folder, run_ts=run_ts).collect()),
            "dates": rows_of(jobs.dim_date(spark, folder).collect()),
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other
