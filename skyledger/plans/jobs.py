"""Runnable jobs: one function per report or table, each taking a session and a folder of input tables.

Every job reads the Parquet input tables it needs from `source_dir` with their declared schemas and
returns a lazy DataFrame; nothing is collected to the driver. Parameters that a report takes (a city,
k, thresholds, a run time) have defaults and can be passed as keywords.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import climate, history, insights, maintenance, marts, pivots, quality, raw, star, topk
from skyledger.operators import declared_tests as declared
from skyledger.operators.staging import stg_holidays as clean_holidays
from skyledger.plans import build, dashboards, incremental, serving
from skyledger.plans.warehouse import Warehouse
from skyledger.sources import export, fetch, ingest
from skyledger.sources import landing as landed
from skyledger.session import materialize
from skyledger.sources.bronze import read_holidays, read_table, read_weather
from skyledger.sources.schemas import TABLE_SCHEMAS, WEATHER_MEASURES
from skyledger.sources.table_store import PartitionedTable, TableStore, run_folder
from skyledger.streaming import summary_stream, weather_stream

#: Default day and time of a scheduled run.
RUN_DAY, RUN_TS = dt.date(2026, 2, 14), dt.datetime(2026, 2, 15, 6)


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, source_dir)


def _written(spark: SparkSession, name: str, df: DataFrame, target: str | None) -> DataFrame:
    """The table `name` after replacing it with `df` in the target folder (default: a new run folder)."""
    store = TableStore(spark, target or run_folder(spark, name))
    store.write(name, df)
    return store.read(name)


# Silver and the star schema


def stg_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned bronze weather."""
    return _wh(spark, source_dir).stg_weather


def stg_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned bronze holidays."""
    return _wh(spark, source_dir).stg_holidays


def holiday_enrichment(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Silver table of weather rows joined to same-day holidays, written to `target`."""
    return _written(spark, "silver_weather_holidays", _wh(spark, source_dir).silver, target)


def dim_date(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _written(spark, "dim_date", _wh(spark, source_dir).dim_date, target)


def dim_location(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _written(spark, "dim_location", _wh(spark, source_dir).dim_location, target)


def dim_holiday(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _written(spark, "dim_holiday", _wh(spark, source_dir).dim_holiday, target)


def fact_daily_weather(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The daily fact, written to `target` (default: a new run folder) partitioned by year."""
    return build.write_fact(_wh(spark, source_dir), TableStore(spark, target or run_folder(spark, build.FACT_TABLE)))


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return star.star_join(wh.fact, wh.dim_date, wh.dim_holiday)


def holiday_month_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.holiday_month_filter(_wh(spark, source_dir).fact)


def city_timeline(spark: SparkSession, source_dir: str, city: str | None = None) -> DataFrame:
    """Daily fact rows of one city; without a city, the first city of the location dimension."""
    wh = _wh(spark, source_dir)
    return star.city_timeline(wh.fact, city or _first_city(wh))


# Gold marts


def mart_weather_summary(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _written(spark, "mart_weather_summary", marts.mart_weather_summary(_wh(spark, source_dir).fact), target)


def mart_per_holiday(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _written(spark, "mart_per_holiday", marts.mart_per_holiday(_wh(spark, source_dir).fact), target)


def mart_yearly_climate_trends(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    mart = marts.mart_yearly_climate_trends(_wh(spark, source_dir).fact)
    return _written(spark, "mart_yearly_climate_trends", mart, target)


def mart_monthly_seasonality(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    mart = marts.mart_monthly_seasonality(_wh(spark, source_dir).fact)
    return _written(spark, "mart_monthly_seasonality", mart, target)


def mart_rain_probability(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    return _written(spark, "mart_rain_probability", marts.mart_rain_probability(_wh(spark, source_dir).fact), target)


def mart_extreme_weather_events(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    mart = marts.mart_extreme_weather_events(_wh(spark, source_dir).fact)
    return _written(spark, "mart_extreme_weather_events", mart, target)


# Per-city insights


def city_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return insights.city_coverage(wh.dim_location, wh.fact)


def holiday_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.holiday_effect(_wh(spark, source_dir).fact)


def yearly_holiday_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.yearly_holiday_effect(_wh(spark, source_dir).fact)


def rain_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.rain_verdict(_wh(spark, source_dir).fact)


def city_holiday_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.city_holiday_stats(_wh(spark, source_dir).fact)


def best_worst_holiday(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.best_worst_holiday(insights.city_holiday_stats(_wh(spark, source_dir).fact))


def city_monthly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.city_monthly_profile(_wh(spark, source_dir).fact)


def holiday_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.holiday_months(_wh(spark, source_dir).fact)


def city_yearly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.city_yearly_profile(_wh(spark, source_dir).fact)


def hottest_wettest_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.hottest_wettest_year(insights.city_yearly_profile(_wh(spark, source_dir).fact))


def wettest_holidays_per_city(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return topk.wettest_holidays_per_city(_wh(spark, source_dir).fact, k)


def hottest_dry_holidays_per_city(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return topk.hottest_dry_holidays_per_city(_wh(spark, source_dir).fact, k)


def holiday_ranking(
    spark: SparkSession, source_dir: str, city: str | None = None, k: int | None = None
) -> DataFrame:
    return topk.holiday_ranking(marts.mart_per_holiday(_wh(spark, source_dir).fact), city, k)


# Pooled insights


def dataset_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.dataset_overview(_wh(spark, source_dir).fact)


def pooled_day_type_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.pooled_day_type_summary(_wh(spark, source_dir).fact)


def pooled_per_holiday(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return insights.pooled_per_holiday(wh.fact, wh.dim_holiday)


def seasonal_control(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.seasonal_control(_wh(spark, source_dir).fact)


def pooled_rain_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.pooled_rain_probability(_wh(spark, source_dir).fact)


def pooled_yearly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.pooled_yearly_trend(_wh(spark, source_dir).fact)


def weekend_vs_weekday_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.weekend_vs_weekday_holidays(_wh(spark, source_dir).fact)


def extreme_temperature_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.extreme_temperature_days(_wh(spark, source_dir).fact)


def approx_extreme_temperature_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.approx_extreme_temperature_days(_wh(spark, source_dir).fact)


def wettest_holidays(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    wh = _wh(spark, source_dir)
    return topk.wettest_holidays(wh.fact, wh.dim_holiday, k)


def hottest_dry_holidays(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    wh = _wh(spark, source_dir)
    return topk.hottest_dry_holidays(wh.fact, wh.dim_holiday, k)


# Raw (uncleaned) reports


def _bronze(spark: SparkSession, source_dir: str):
    return read_weather(spark, source_dir), read_holidays(spark, source_dir)


def raw_flat_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw.raw_flat_fact(*_bronze(spark, source_dir))


def raw_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw.raw_timeline(*_bronze(spark, source_dir))


def raw_holiday_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw.raw_holiday_days(*_bronze(spark, source_dir))


def raw_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw.raw_summary(*_bronze(spark, source_dir))


def raw_per_holiday(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw.raw_per_holiday(*_bronze(spark, source_dir))


def raw_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw.raw_yearly(read_weather(spark, source_dir))


def raw_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw.raw_monthly(*_bronze(spark, source_dir))


def raw_rain_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw.raw_rain_probability(*_bronze(spark, source_dir))


def raw_wettest_holidays(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return raw.raw_wettest_holidays(*_bronze(spark, source_dir), k=k)


# Pivots for dashboard panels


def pivot_temp_by_day_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return pivots.pivot_temp_by_day_type(marts.mart_weather_summary(_wh(spark, source_dir).fact))


def pivot_rain_by_day_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return pivots.pivot_rain_by_day_type(marts.mart_rain_probability(_wh(spark, source_dir).fact))


def pivot_yearly_temp_by_city(spark: SparkSession, source_dir: str, cities: list[str] | None = None) -> DataFrame:
    return pivots.pivot_yearly_temp_by_city(marts.mart_yearly_climate_trends(_wh(spark, source_dir).fact), cities)


def pivot_yearly_precip_by_city(
    spark: SparkSession, source_dir: str, cities: list[str] | None = None
) -> DataFrame:
    return pivots.pivot_yearly_precip_by_city(marts.mart_yearly_climate_trends(_wh(spark, source_dir).fact), cities)


def pivot_monthly_by_day_type(spark: SparkSession, source_dir: str, city: str | None = None) -> DataFrame:
    """Month rows for one city; without a city, the first city name of the location dimension."""
    wh = _wh(spark, source_dir)
    return pivots.pivot_monthly_by_day_type(marts.mart_monthly_seasonality(wh.fact), city or _first_city(wh))


def yearly_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean maximum temperature and rain with one row per city, for any number of cities."""
    return pivots.yearly_by_city(marts.mart_yearly_climate_trends(_wh(spark, source_dir).fact))


def monthly_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly holiday and regular-day maximum temperature with one row per city."""
    return pivots.monthly_by_city(marts.mart_monthly_seasonality(_wh(spark, source_dir).fact))


def pivot_monthly_by_city_day_type(
    spark: SparkSession, source_dir: str, cities: list[str] | None = None
) -> DataFrame:
    return pivots.pivot_monthly_by_city_day_type(marts.mart_monthly_seasonality(_wh(spark, source_dir).fact), cities)


# Data quality


def check_not_null(
    spark: SparkSession, source_dir: str, table: str = "stg_weather", column: str = "country_code"
) -> DataFrame:
    """Rows of a warehouse table whose column is null; by default cleaned weather without a country."""
    return quality.check_not_null(_wh(spark, source_dir).relations()[table], column)


def check_unique(
    spark: SparkSession, source_dir: str, table: str = "dim_holiday", columns: str | list[str] = "holiday_id"
) -> DataFrame:
    """Repeated key values of a warehouse table; by default holiday ids shared by variants."""
    return quality.check_unique(_wh(spark, source_dir).relations()[table], columns)


def check_relationships(
    spark: SparkSession,
    source_dir: str,
    child: str = "fact_daily_weather",
    column: str = "date_key",
    parent: str = "dim_date",
    field: str = "date_key",
) -> DataFrame:
    """Child rows with a key missing from the parent; by default fact days missing from the date dimension."""
    tables = _wh(spark, source_dir).relations()
    orphans = quality.check_relationships(tables[child], column, tables[parent], field)
    return orphans.select("fact_id", column) if child == "fact_daily_weather" else orphans


def run_quality_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 27 declared data tests over the built layers, one row per test."""
    return quality.quality_report(_wh(spark, source_dir).relations())


def run_declared_tests(
    spark: SparkSession, source_dir: str, tests: Sequence[declared.DataTest] = declared.BRONZE_TESTS
) -> DataFrame:
    """Failures of each declared test over the input tables and the relations built from them."""

    def table(name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(spark, source_dir, name)
        built = _wh(spark, source_dir).relations()
        if name not in built:
            raise ValueError(f"unknown table: {name}")
        return built[name]

    return declared.run_declared_tests(tests, table)


def city_day_grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.city_day_grain_check(_wh(spark, source_dir).fact)


# Table upkeep


def latest_weather_readings(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Current reading per location and day: the bronze rows are merged into the keyed table
    `latest_readings` in `target` (default: a new run folder); changed days update, new days insert."""
    weather = read_weather(spark, source_dir)
    store = TableStore(spark, target or run_folder(spark, "latest-readings"))
    if store.exists("latest_readings"):
        merged = maintenance.merge_readings(store.read("latest_readings"), weather)
    else:
        merged = maintenance.latest_weather_readings(weather)
    store.write("latest_readings", merged)
    return store.read("latest_readings")


def load_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose reading a later bronze load revised, with the size of each change."""
    return maintenance.load_corrections(read_weather(spark, source_dir))


def holiday_variant_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holidays listed under more than one variant in a country, with the years of each variant."""
    return quality.holiday_variant_report(_wh(spark, source_dir).stg_holidays)


def retention_archive(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, target: str | None = None
) -> DataFrame:
    """Bronze weather rows older than five years before `as_of` (default: today, UTC), moved to an archive.

    In `target` (default: a new run folder) the other rows replace the table `weather`, from which a later run
    starts. The archive has a part for each version of that table that rows were moved from. A run that broke off
    before the active table was replaced is repeated from the same version and replaces its own part, so active
    plus archive is always the whole input. `weather_archive` reads the archive.
    """
    store = TableStore(spark, target or run_folder(spark, "retention"))
    version = store.current_version("weather")
    weather = store.read("weather") if version else read_weather(spark, source_dir)
    active, archived = maintenance.retention_split(weather, as_of or _today())
    if version and archived.isEmpty():
        return archived
    moved_from = version or "source"
    _archive(store).write(archived.withColumn("moved_from", F.lit(moved_from)), [moved_from])
    store.write("weather", active)
    return _archive(store).read(weather.schema, [moved_from])


def _archive(store: TableStore) -> PartitionedTable:
    return PartitionedTable(store, "weather_archive", "moved_from")


def weather_archive(spark: SparkSession, target: str) -> DataFrame:
    """All rows that `retention_archive` has moved to the archive in `target`."""
    return _archive(TableStore(spark, target)).read(TABLE_SCHEMAS["weather_obs"])


def source_freshness(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Freshness of each source at `as_of` (default: the start of today, UTC)."""
    at = as_of or dt.datetime.combine(_today(), dt.time())
    return maintenance.source_freshness(*_bronze(spark, source_dir), at)


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _first_city(wh: Warehouse) -> str:
    first = wh.dim_location.orderBy("location_id").select("city_name").first()
    return first[0] if first else ""


# Ingest


def _landing(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def ingest_request_plan(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, years: int = 5
) -> DataFrame:
    """Fetch requests for a run on `as_of` (default: today, UTC) from the configured locations."""
    return ingest.ingest_request_plan(_landing(spark, source_dir, "locations"), as_of or _today(), years)


def fetch_and_land(
    spark: SparkSession,
    source_dir: str,
    feeds: fetch.Feeds | None = None,
    plan: DataFrame | None = None,
    target: str | None = None,
) -> DataFrame:
    """Request both feeds and land every try, failures included, in `target` (default: a new run folder).

    Without `feeds` and a request plan, the landed responses of `source_dir` are fetched again from their record.
    For the live services pass `fetch.LiveFeeds(partitions=20)` and the plan of `ingest_request_plan`.
    """
    landing = _landing(spark, source_dir, "weather_landing"), _landing(spark, source_dir, "holiday_landing")
    requests = fetch.recorded_requests(*landing) if plan is None else fetch.planned_requests(plan)
    store = TableStore(spark, target or run_folder(spark, "fetch"))
    return fetch.tries_report(*fetch.fetch_and_land(store, feeds or fetch.RecordedFeeds(*landing), *requests))


def request_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.request_outcomes(_landing(spark, source_dir, "weather_landing"))


def weather_payload_audit(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """One verdict per landed weather response. Invalid responses are written whole, with their verdict, to
    the table `weather_quarantine` in `target` (default: a new run folder)."""
    landing = _landing(spark, source_dir, "weather_landing")
    store = TableStore(spark, target or run_folder(spark, "weather-audit"))
    store.write("weather_quarantine", landed.weather_quarantine(landing))
    return landed.weather_payload_audit(landing)


def weather_payload_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.weather_payload_rows(_landing(spark, source_dir, "weather_landing"))


def holiday_payload_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return landed.holiday_payload_rows(_landing(spark, source_dir, "holiday_landing"))


def ingest_weather_landing(
    spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None, target: str | None = None
) -> DataFrame:
    """A weather ingest run from the landed responses into a table store; returns the new bronze table.

    `run_ts` defaults to the time the last response landed; `target` to a new folder under the session's
    checkpoint folder. The bronze table of `source_dir` is the previous table kept on an empty batch.
    """
    landing = _landing(spark, source_dir, "weather_landing")
    store = TableStore(spark, target or run_folder(spark, "weather-ingest"))
    run_ts = run_ts or ingest.latest_fetch(landing)
    return ingest.run_weather_ingest(landing, store, run_ts, previous=read_weather(spark, source_dir))


def ingest_chosen_fields(
    spark: SparkSession,
    source_dir: str,
    fields: Sequence[str] = (*WEATHER_MEASURES, "snow_depth_max"),
    run_ts: dt.datetime = RUN_TS,
    target: str | None = None,
) -> DataFrame:
    """A weather ingest run that keeps the given daily fields; returns the new bronze table.

    A response that lacks a field still gives its days, with nulls there, so a field can be added at any time.
    `target` defaults to a new run folder. On an empty batch the bronze table of `source_dir` stays.
    """
    store = TableStore(spark, target or run_folder(spark, "weather-ingest"))
    previous = read_weather(spark, source_dir)
    return ingest.run_weather_ingest(_landing(spark, source_dir, "weather_landing"), store, run_ts, previous, fields)


def ingest_holiday_landing(
    spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None, target: str | None = None
) -> DataFrame:
    """A holiday ingest run from the landed calendars into a table store; returns the new bronze table."""
    landing = _landing(spark, source_dir, "holiday_landing")
    store = TableStore(spark, target or run_folder(spark, "holiday-ingest"))
    run_ts = run_ts or ingest.latest_fetch(landing)
    return ingest.run_holiday_ingest(landing, store, run_ts, previous=read_holidays(spark, source_dir))


def full_elt_run(
    spark: SparkSession, source_dir: str, run_ts: dt.datetime = RUN_TS, target: str | None = None
) -> DataFrame:
    """A whole scheduled run into `target` (default: a new run folder): landed responses of both feeds become the
    bronze tables, the warehouse is built from these alone, and the results of the data tests are written to
    `quality_report`. Failed tests hold nothing back. Returns the new summary mart."""
    store = TableStore(spark, target or run_folder(spark, "full-run"))
    weather = ingest.run_weather_ingest(_landing(spark, source_dir, "weather_landing"), store, run_ts)
    holidays = ingest.run_holiday_ingest(_landing(spark, source_dir, "holiday_landing"), store, run_ts)
    wh = Warehouse(weather, holidays)
    build.build_warehouse(wh, store)
    store.write("stg_weather", wh.stg_weather)
    store.write("stg_holidays", wh.stg_holidays)
    store.write("quality_report", quality.quality_report(wh.relations()))
    return store.read("mart_weather_summary")


# The stored history and what it tells


def _calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named holidays of the bronze table and the landed calendars."""
    landing = ingest.holiday_batch(_landing(spark, source_dir, "holiday_landing"), RUN_TS)
    return history.holiday_calendar(clean_holidays(read_holidays(spark, source_dir).unionByName(landing)))


def _new_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = history.readings(read_weather(spark, source_dir), "_ingested_at", F.lit(None))
    rows = landed.weather_payload_rows(_landing(spark, source_dir, "weather_landing"), ["fetched_at"])
    return stored.unionByName(history.readings(rows, "fetched_at", F.col("response_id")))


def _city_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per location and day, without storing the history."""
    return history.city_days(history.latest(_new_readings(spark, source_dir)), _calendar(spark, source_dir))


def refresh_city_days(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Bring bronze and newly landed readings into the history in `target` (default: a new run folder).

    The table `current_readings` holds the reading that counts for each location and day, `holidays` every named
    holiday; a later run adds its landings to them, and the same input again changes nothing. `city_days` joins the
    two and is returned.
    Invalid responses go to `weather_quarantine` with their reason.
    """
    store = TableStore(spark, target or run_folder(spark, "city-days"))
    store.write("weather_quarantine", landed.weather_quarantine(_landing(spark, source_dir, "weather_landing")))
    found = _new_readings(spark, source_dir)
    if store.exists("current_readings"):
        found = store.read("current_readings").unionByName(found)
    store.write("current_readings", history.latest(found))
    calendar = _calendar(spark, source_dir)
    if store.exists("holidays"):
        calendar = store.read("holidays").unionByName(calendar).distinct()
    store.write("holidays", calendar)
    store.write("city_days", history.city_days(store.read("current_readings"), store.read("holidays")))
    return store.read("city_days")


def seasonal_year_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """How warm and wet each year of a location was for the months it covers."""
    return history.seasonal_year_anomalies(_city_days(spark, source_dir))


def long_weekend_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather over the long weekends that holidays form with weekends, per location."""
    return history.long_weekend_weather(_city_days(spark, source_dir), materialize(_calendar(spark, source_dir)))


def matched_holiday_effect(spark: SparkSession, source_dir: str, window: int = 15) -> DataFrame:
    """Holidays against the regular days around them, per location and measure."""
    return history.matched_holiday_effect(_city_days(spark, source_dir), window)


def holiday_outlook(spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY, window: int = 7) -> DataFrame:
    """Weather to expect on the holidays after `as_of`, per location."""
    calendar = materialize(_calendar(spark, source_dir))
    return history.holiday_outlook(_city_days(spark, source_dir), calendar, as_of, window)


def backfill_request_plan(
    spark: SparkSession, source_dir: str, as_of: dt.date = RUN_DAY, years: int = 5
) -> DataFrame:
    """Requests for the days that the history of each configured location lacks."""
    start, end = ingest.request_window(as_of, years)
    return history.backfill_request_plan(
        _city_days(spark, source_dir), _landing(spark, source_dir, "locations"), start, end
    )


def suspect_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current readings that are impossible or implausible, one row for each reason."""
    return climate.suspect_readings(history.latest(_new_readings(spark, source_dir)))


def weather_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heat waves, cold, dry and wet spells of each location with the holidays in them."""
    return climate.weather_spells(_city_days(spark, source_dir))


def location_climate_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The climate zone of each location by its own readings."""
    return climate.location_climate_zones(history.without_negative_rain(history.latest(_new_readings(spark, source_dir))))


def stream_weather_landing(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stream the landed weather responses into the keyed daily table and return it after all input."""
    root = target or run_folder(spark, "weather-stream")
    return weather_stream.run_weather_stream(
        spark,
        source_dir,
        f"{root}/tables",
        f"{root}/checkpoint",
        file_pattern="weather_landing*.parquet",
        max_files_per_trigger=1,
    )


def stream_weather_summary(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Stream both feeds into the holiday and regular-day figures of each location; a later run resumes in `target`."""
    root = target or run_folder(spark, "summary-stream")
    known = read_holidays(spark, source_dir)
    return summary_stream.run_summary_stream(spark, source_dir, f"{root}/tables", f"{root}/checkpoint", known)


# Whole builds, serving and exports


def build_warehouse(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build the 13 warehouse relations into `target` (default: a new run folder); returns the fact."""
    store = TableStore(spark, target or run_folder(spark, "warehouse"))
    return build.build_warehouse(_wh(spark, source_dir), store)


def incremental_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Bring the warehouse in `target` (default: a new run folder) up to date with all loads; returns the fact.

    Loads applied before change nothing. `incremental.IncrementalWarehouse` reads the dimensions and marts.
    """
    store = TableStore(spark, target or run_folder(spark, "incremental"))
    return incremental.incremental_build(store, *_bronze(spark, source_dir)).fact


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return build.layer_row_counts(_wh(spark, source_dir))


def gold_sql_views(spark: SparkSession, source_dir: str, min_days: int = 1) -> DataFrame:
    """Register the gold views and aliases, then answer a parameterised query over the summary alias."""
    serving.register_gold_views(_wh(spark, source_dir).relations())
    return serving.query(
        spark,
        "SELECT city, country_code, day_type, num_days, avg_max_temp FROM summary "
        "WHERE num_days >= :min_days ORDER BY city, country_code, day_type",
        {"min_days": min_days},
    )


def report_slice(spark: SparkSession, source_dir: str, city: str | None = None) -> DataFrame:
    """The yearly panel: year as text, location, mean maximum temperature and total rain."""
    yearly = marts.mart_yearly_climate_trends(_wh(spark, source_dir).fact)
    return serving.report_slice(yearly, serving.YEARLY_PANEL, city)


def publish_city_dashboards(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Publish the panels of all locations to `target` (default: a new run folder), replacing the last ones.

    `dashboards.city_dashboard` reads the panels of one location from there.
    """
    store = TableStore(spark, target or run_folder(spark, "dashboards"))
    return dashboards.publish(store, dashboards.city_dashboards(_wh(spark, source_dir).fact))


def published_figure_changes(spark: SparkSession, source_dir: str, load: str | None = None) -> DataFrame:
    """What the load `load` (default: the newest) changed in the published dashboards."""
    return dashboards.figure_changes(*_bronze(spark, source_dir), load)


def bi_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Export the six BI tables to `target` (a JDBC URL or folder; default: a new run folder)."""
    weather, holidays = _bronze(spark, source_dir)
    return export.bi_export(spark, weather, holidays, target or run_folder(spark, "bi-export"))


def report_json_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the seven raw JSON reports to `target` (default: a new run folder)."""
    weather, holidays = _bronze(spark, source_dir)
    return export.report_json_export(spark, weather, holidays, target or run_folder(spark, "json-reports"))
