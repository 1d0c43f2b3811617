"""Ingest runs: plan the fetch requests, then turn landed responses into the bronze tables.

A run is: plan requests from the configured locations; fetch them (outside this library, landing one row
per attempt); then, here, validate and flatten the landed responses, stamp one batch lineage on every
row, and replace the bronze table atomically. Invalid responses go to a quarantine table with their
verdict, and every request's outcome is written, so failed locations stay visible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType

from skyledger.functions.calendar import ntz_literal
from skyledger.sources import landing as landed
from skyledger.sources.schemas import WEATHER_MEASURES
from skyledger.sources.table_store import TableStore

# Observations are requested up to this many days before the run day, so late corrections settle first.
LAG_DAYS = 7

WEATHER_SOURCE = "weather_api"
HOLIDAY_SOURCE = "holiday_api"

PLAN_COLUMNS = ["request_type", "city", "country_code", "year", "latitude", "longitude", "start_date", "end_date"]


def request_window(as_of: dt.date, years: int = 5) -> tuple[dt.date, dt.date]:
    """First and last day that a run on `as_of` requests, as in `ingest_request_plan`."""
    end = as_of - dt.timedelta(days=LAG_DAYS)
    day = 28 if (end.month, end.day) == (2, 29) else end.day
    return end.replace(year=end.year - years, day=day), end


def ingest_request_plan(locations: DataFrame, as_of: dt.date, years: int = 5) -> DataFrame:
    """Requests for one run: a weather request per location and a holiday request per country and year.

    The window ends LAG_DAYS before `as_of` and starts on the same month and day `years` years earlier
    (29 February becomes 28 February). A country with many cities is requested once per year. A location
    listed twice uses its smallest latitude, then longitude.
    """
    end = F.date_sub(F.lit(as_of), LAG_DAYS)
    start = F.add_months(end, -12 * years)
    weather = (
        locations.groupBy("city", "country_code")
        .agg(F.min(F.struct("latitude", "longitude")).alias("p"))
        .select(
            F.lit("weather").alias("request_type"),
            "city",
            "country_code",
            F.lit(None).cast(IntegerType()).alias("year"),
            F.col("p.latitude").alias("latitude"),
            F.col("p.longitude").alias("longitude"),
        )
    )
    holidays = (
        locations.select("country_code")
        .distinct()
        .select(
            F.lit("holiday").alias("request_type"),
            F.lit(None).cast(StringType()).alias("city"),
            "country_code",
            F.explode(F.sequence(F.year(start), F.year(end))).alias("year"),
            F.lit(None).cast(DoubleType()).alias("latitude"),
            F.lit(None).cast(DoubleType()).alias("longitude"),
        )
    )
    holidays = holidays.withColumn("year", F.col("year").cast(IntegerType()))
    return (
        weather.unionByName(holidays)
        .withColumn("start_date", start.cast(DateType()))
        .withColumn("end_date", end.cast(DateType()))
        .select(*PLAN_COLUMNS)
    )


def lineage_stamp(df: DataFrame, source: str, run_ts: dt.datetime) -> DataFrame:
    """Add the source name, the run's batch id (UTC yyyyMMdd_HHmmss) and its ingest time to every row."""
    ts = ntz_literal(run_ts)
    return df.withColumns(
        {
            "_source_system": F.lit(source),
            "_batch_id": F.lit(run_ts.strftime("%Y%m%d_%H%M%S")),
            "_ingested_at": ts,
        }
    )


BRONZE_HOLIDAY_COLUMNS = ["date", "localName", "name", "countryCode", "fixed", "global", "types"]
LINEAGE_COLUMNS = ["_source_system", "_batch_id", "_ingested_at"]
#: Columns of the bronze weather table that a daily field can't be named after.
TAKEN_COLUMNS = {"time", "city", "country_code", "response_id", "request_id", *LINEAGE_COLUMNS}


def weather_batch(landing: DataFrame, run_ts: dt.datetime, fields: Sequence[str] | None = None) -> DataFrame:
    """New bronze weather rows from landed responses, in bronze column order, with lineage.

    `fields` are the daily fields to keep. Those that a response lacks are null. Without a choice, the three
    standard measures are kept and a response must hold them all.
    """
    chosen = WEATHER_MEASURES if fields is None else fields
    if len({f.lower() for f in chosen} - TAKEN_COLUMNS) < len(chosen):
        raise ValueError(f"daily fields must differ from each other and from {sorted(TAKEN_COLUMNS)}: {list(chosen)}")
    rows = landed.weather_payload_rows(landing, fields=chosen, optional=fields is not None)
    return lineage_stamp(rows.drop("response_id", "request_id"), WEATHER_SOURCE, run_ts)


def holiday_batch(landing: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """New bronze holiday rows from landed calendar responses, with lineage."""
    rows = landed.holiday_payload_rows(landing).select(*BRONZE_HOLIDAY_COLUMNS)
    return lineage_stamp(rows, HOLIDAY_SOURCE, run_ts)


def latest_fetch(landing: DataFrame) -> dt.datetime:
    """The time the last response landed: the natural run time of an ingest right after the fetches."""
    value = landing.agg(F.max("fetched_at")).first()[0]
    return value or dt.datetime(1970, 1, 1)


def run_weather_ingest(
    landing: DataFrame,
    store: TableStore,
    run_ts: dt.datetime,
    previous: DataFrame | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """A whole weather ingest run into `store`; returns the bronze weather table after the run.

    Writes `weather_quarantine` (invalid responses and their verdict) and `request_outcomes`, then replaces
    `weather` atomically if the batch has rows. An empty batch leaves the previous table, which is either
    the store's current `weather` or `previous`. The uncleaned copy is exposed as the view `raw_weather`.
    `fields` are as in `weather_batch`.
    """
    batch = weather_batch(landing, run_ts, fields)
    quarantine = landed.weather_quarantine(landing, WEATHER_MEASURES if fields is None else fields, fields is not None)
    store.write("weather_quarantine", quarantine)
    store.write("request_outcomes", landed.request_outcomes(landing))
    if not store.write_if_rows("weather", batch) and not store.exists("weather"):
        bronze = previous if previous is not None else batch
    else:
        bronze = store.read("weather")
    bronze.createOrReplaceTempView("raw_weather")
    return bronze


def run_holiday_ingest(
    landing: DataFrame, store: TableStore, run_ts: dt.datetime, previous: DataFrame | None = None
) -> DataFrame:
    """A whole holiday ingest run into `store`; returns the bronze holiday table after the run.

    Error responses are skipped, not retried, and recorded in `holiday_errors`.
    """
    store.write("holiday_errors", landed.holiday_errors(landing))
    batch = holiday_batch(landing, run_ts)
    if not store.write_if_rows("holidays", batch) and not store.exists("holidays"):
        bronze = previous if previous is not None else batch
    else:
        bronze = store.read("holidays")
    bronze.createOrReplaceTempView("raw_holidays")
    return bronze


# Requests of a run on the current day.
INGEST_REQUEST_PLAN_SQL = """
WITH w AS (SELECT CAST(current_date - INTERVAL 7 DAY AS DATE) AS end_date),
win AS (SELECT CAST(end_date - INTERVAL 5 YEAR AS DATE) AS start_date, end_date FROM w)
SELECT 'weather' AS request_type, city, country_code, CAST(NULL AS INTEGER) AS year,
  arg_min(latitude, (latitude, longitude)) AS latitude, arg_min(longitude, (latitude, longitude)) AS longitude,
  (SELECT start_date FROM win) AS start_date, (SELECT end_date FROM win) AS end_date
FROM locations GROUP BY city, country_code
UNION ALL
SELECT 'holiday', CAST(NULL AS VARCHAR), c.country_code, CAST(y.year AS INTEGER), CAST(NULL AS DOUBLE),
  CAST(NULL AS DOUBLE), win.start_date, win.end_date
FROM (SELECT DISTINCT country_code FROM locations) c, win,
  LATERAL (SELECT unnest(range(year(win.start_date), year(win.end_date) + 1)) AS year) y
"""

# Bronze rows of an ingest run that keeps snow depth beside the standard measures.
INGEST_CHOSEN_FIELDS_SQL = f"""
WITH landed AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.daily') END AS daily
  FROM ({landed.DEDUP_WEATHER_SQL}) WHERE http_status = 200
),
sized AS (
  SELECT *, json_array_length(daily, '$.time') AS days,
    list_transform(['temperature_2m_max', 'temperature_2m_min', 'precipitation_sum', 'snow_depth_max'], lambda f:
      CASE WHEN json_type(daily, '$.' || f) = 'ARRAY' THEN json_array_length(daily, '$.' || f) END) AS lengths
  FROM landed WHERE json_type(daily, '$.time') = 'ARRAY'
),
entries AS (
  SELECT *, unnest(range(CAST(days AS BIGINT))) AS i FROM sized WHERE len(list_filter(lengths, lambda n: n != days)) = 0
)
SELECT CAST(try_strptime(json_extract_string(daily, '$.time[' || i || ']'), '%Y-%m-%d') AS TIMESTAMP) AS time,
  TRY_CAST(json_extract_string(daily, '$.temperature_2m_max[' || i || ']') AS DOUBLE) AS temperature_2m_max,
  TRY_CAST(json_extract_string(daily, '$.temperature_2m_min[' || i || ']') AS DOUBLE) AS temperature_2m_min,
  TRY_CAST(json_extract_string(daily, '$.precipitation_sum[' || i || ']') AS DOUBLE) AS precipitation_sum,
  TRY_CAST(json_extract_string(daily, '$.snow_depth_max[' || i || ']') AS DOUBLE) AS snow_depth_max,
  city, country_code, 'weather_api' AS _source_system, '20260215_060000' AS _batch_id,
  TIMESTAMP '2026-02-15 06:00:00' AS _ingested_at
FROM entries
"""


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Append per-location batches by column name, keeping duplicates; a column missing from a batch is null."""
    if not frames:
        raise ValueError("no batches to append")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
