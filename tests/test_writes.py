"""Jobs that write: the build, exports, ingest runs, retention and merges read back what they promise."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from conftest import data_dir, rows_of

from skyledger.operators import marts
from skyledger.plans import jobs
from skyledger.plans.build import layer_row_counts
from skyledger.plans.warehouse import Warehouse
from skyledger.session import drop_working_tables
from skyledger.sources import ingest
from skyledger.sources.bronze import read_table, read_weather
from skyledger.sources.schemas import WEATHER_LANDING
from skyledger.sources.table_store import TableStore


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def fresh() -> str:
    return tempfile.mkdtemp(prefix="writes-test-")


def test_build_writes_every_relation(spark, folder):
    target = fresh()
    fact = jobs.build_warehouse(spark, folder, target=target)
    store = TableStore(spark, target)
    wh = Warehouse.from_dir(spark, folder)
    assert rows_of(fact.collect()) == rows_of(wh.fact.collect())
    for name in marts.MARTS:
        assert rows_of(store.read(name).collect()) == rows_of(marts.MARTS[name](wh.fact).collect()), name
    for name in ["silver_weather_holidays", "dim_date", "dim_location", "dim_holiday"]:
        assert store.read(name).count() == wh.relations()[name].count(), name
    assert spark.table("stg_weather").count() == wh.stg_weather.count()
    assert [p.name for p in store._fs(target).listStatus(store._path(f"{target}/fact_daily_weather"))]


def test_layer_counts_match_relations(spark, folder):
    wh = Warehouse.from_dir(spark, folder)
    counts = {(r.layer, r.table_name): r.row_count for r in layer_row_counts(wh).collect()}
    assert len(counts) == 17
    assert counts[("gold", "fact_daily_weather")] == wh.fact.count()
    assert counts[("bronze", "weather")] == counts[("raw", "weather")] == wh.weather.count()


def test_exports_read_back_their_sources(spark, folder):
    counts = {r.table_name: r.row_count for r in jobs.bi_export(spark, folder, target=fresh()).collect()}
    assert counts["weather"] == read_weather(spark, folder).count()
    assert counts["fact_weather_holiday"] == jobs.raw_flat_fact(spark, folder).count()
    reports = {r.report: r.row_count for r in jobs.report_json_export(spark, folder, target=fresh()).collect()}
    assert len(reports) == 7
    assert reports["timeline"] == counts["fact_weather_holiday"]
    assert reports["wettest_holidays"] == 10


def test_retention_keeps_every_row(spark, folder):
    target = fresh()
    archived = jobs.retention_archive(spark, folder, as_of=dt.date(2027, 1, 10), target=target).count()
    store = TableStore(spark, target)
    assert archived == jobs.weather_archive(spark, target).count() > 0
    assert store.read("weather").count() + archived == read_weather(spark, folder).count()


def test_merging_readings_twice_changes_nothing(spark, folder):
    target = fresh()
    first = rows_of(jobs.latest_weather_readings(spark, folder, target=target).collect())
    second = rows_of(jobs.latest_weather_readings(spark, folder, target=target).collect())
    assert first == second == rows_of(jobs.latest_weather_readings(spark, folder).collect())


def test_ingest_run_and_empty_batch(spark, folder):
    run_ts = dt.datetime(2026, 2, 8, 6, 0, 0)
    target = fresh()
    bronze = jobs.ingest_weather_landing(spark, folder, run_ts=run_ts, target=target)
    assert bronze.count() == jobs.weather_payload_rows(spark, folder).count()
    lineage = bronze.select("_source_system", "_batch_id").distinct().collect()
    assert {(r._source_system, r._batch_id) for r in lineage} == {("weather_api", "20260208_060000")}
    store = TableStore(spark, target)
    assert store.read("request_outcomes").count() == jobs.request_outcomes(spark, folder).count()
    # A later run whose responses all failed leaves the bronze table as it was.
    failed = read_table(spark, folder, "weather_landing").limit(0)
    again = ingest.run_weather_ingest(failed, store, dt.datetime(2026, 2, 9), previous=None)
    assert again.count() == bronze.count()
    assert spark.createDataFrame([], WEATHER_LANDING).count() == 0


WRITING_JOBS = [
    "holiday_enrichment", "dim_date", "dim_location", "dim_holiday", "fact_daily_weather", "mart_weather_summary",
    "mart_per_holiday", "mart_yearly_climate_trends", "mart_monthly_seasonality", "mart_rain_probability",
    "mart_extreme_weather_events", "latest_weather_readings",
]


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_jobs_write_their_table_without_being_told_where(spark, name):
    found = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert found.count() > 0
    assert all("/skyledger-" in f for f in found.inputFiles())


def test_running_retention_again_moves_nothing(spark, tmp_path):
    as_of = dt.date(2028, 1, 1)
    source = jobs.read_weather(spark, data_dir("sf0.001")).count()
    sizes = []
    for _ in range(2):
        jobs.retention_archive(spark, data_dir("sf0.001"), as_of, str(tmp_path))
        store = TableStore(spark, str(tmp_path))
        sizes.append((jobs.weather_archive(spark, str(tmp_path)).count(), store.read("weather").count()))
    assert sizes[0] == sizes[1] and sizes[0][0] > 0 and sum(sizes[0]) == source


def test_a_lagging_clock_cannot_hide_a_commit(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    for n in range(3):
        monkeypatch.setattr("time.time", lambda n=n: 1000.0 - n)
        store.write("t", spark.range(n))
    assert store.read("t").count() == 2


def test_a_reading_that_is_no_number_fails(spark):
    from skyledger.functions.numeric import to_decimal_half_away

    with pytest.raises(Exception, match="NaN is no decimal"):
        spark.createDataFrame([(float("nan"),)], "x double").select(to_decimal_half_away("x", 5, 2)).collect()


def test_retention_that_broke_off_archives_nothing_twice(spark, tmp_path, monkeypatch):
    source = read_weather(spark, data_dir("sf0.001"))
    for year in (2027, 2028, 2029):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(TableStore, "write", broken_write)
            jobs.retention_archive(spark, data_dir("sf0.001"), dt.date(year, 1, 1), str(tmp_path))
        moved = jobs.retention_archive(spark, data_dir("sf0.001"), dt.date(year, 1, 1), str(tmp_path))
        assert {r[0] for r in moved.selectExpr("year(time)").distinct().collect()} == {year - 6}
        kept = TableStore(spark, str(tmp_path)).read("weather").unionByName(jobs.weather_archive(spark, str(tmp_path)))
        assert kept.exceptAll(source).isEmpty() and source.exceptAll(kept).isEmpty()


def broken_write(*_):
    """A made-up failure between the writes of the archive and of the active table."""
    raise RuntimeError


def test_dropped_working_tables_are_built_again(spark, tmp_path):
    before = jobs.holiday_effect(spark, data_dir("sf0.001")).collect()
    stored = jobs.mart_weather_summary(spark, data_dir("sf0.001"), str(tmp_path))
    folder = jobs.star_join(spark, data_dir("sf0.001")).inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
    assert os.path.isdir(folder)
    assert drop_working_tables(spark) > 0 and not os.path.exists(folder)
    assert stored.count() > 0 and rows_of(jobs.holiday_effect(spark, data_dir("sf0.001")).collect()) == rows_of(before)
