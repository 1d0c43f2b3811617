"""Holiday and regular-day figures of every location, kept current while weather and calendars land.

Beside the daily table of the weather stream there are two more tables, both split by calendar month: the known
holidays, and the totals of each location and day type. A batch of either feed adds up the totals of the months it
touches anew from the days as they are now. So a newer reading replaces the old one in every figure, and a
holiday that is landed late moves its days from one day type to the other. Readers add up the monthly totals.

New holidays are stored after the totals that count them. If a run breaks in between, they are still new when the
batch is repeated, and the totals are added up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numeric import RAW_DECIMAL, round_half_away
from skyledger.operators.history import MEASURES, PLACE, holiday_calendar, without_negative_rain
from skyledger.operators.staging import stg_holidays
from skyledger.sources import landing as landed
from skyledger.sources.ingest import holiday_batch, latest_fetch
from skyledger.sources.schemas import HOLIDAY_LANDING
from skyledger.sources.table_store import PartitionedTable, TableStore
from skyledger.streaming import weather_stream

HOLIDAYS, TOTALS, HOLIDAY_QUARANTINE = "holidays", "day_type_totals", "holiday_quarantine"
_HOLIDAY_ROW = "date_key date, country_code string"
_TOTALS_ROW = "city string, country_code string, day_type string, days long, " + ", ".join(
    f"n_{m} long, sum_{m} decimal(28,4)" for m in MEASURES
)


def _month() -> Column:
    return F.date_format("date_key", "yyyy-MM").alias("_month")


def _holidays(store: TableStore) -> PartitionedTable:
    return PartitionedTable(store, HOLIDAYS, "_month")


def _add_up(store: TableStore, months: list[str], holidays: DataFrame) -> None:
    """Replace the totals of those months that have days by the totals of their current days."""
    months = sorted(weather_stream.daily_store(store).values().intersection(months))
    if not months:
        return
    days = without_negative_rain(weather_stream.daily_table(store, months))
    marked = days.join(holidays.withColumn("is_holiday", F.lit(True)), ["date_key", "country_code"], "left")
    sums = [(F.count(m).alias(f"n_{m}"), F.sum(F.col(m).cast(RAW_DECIMAL)).alias(f"sum_{m}")) for m in MEASURES]
    day_type = F.when(F.col("is_holiday"), "Holiday").otherwise("Regular Day").alias("day_type")
    totals = marked.groupBy(_month(), *PLACE, day_type).agg(F.count("*").alias("days"), *[c for pair in sums for c in pair])
    PartitionedTable(store, TOTALS, "_month").write(totals, months)


def apply_weather(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Apply landed weather responses to the daily table and to the totals of their months."""
    months = weather_stream.apply_batch(store, batch, batch_id)
    if months:
        _add_up(store, months, _holidays(store).read(_HOLIDAY_ROW, months))


def add_holidays(store: TableStore, holidays: DataFrame) -> None:
    """Add the days of cleaned holidays that are not known yet, and correct the totals of their months."""
    known = _holidays(store).read(_HOLIDAY_ROW)
    new = holiday_calendar(holidays).select("date_key", "country_code").distinct()
    new = new.join(known, ["date_key", "country_code"], "left_anti").persist()
    try:
        # A calendar spans a few years, so these are some dozens of values.
        months = [r[0] for r in new.select(_month()).distinct().collect()]
        if months:
            both = _holidays(store).read(_HOLIDAY_ROW, months).unionByName(new)
            _add_up(store, months, both)
            _holidays(store).write(both.select("*", _month()), months)
    finally:
        new.unpersist()


def apply_calendars(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Apply landed holiday calendars; those with an error status or an unreadable body are set aside."""
    errors = landed.holiday_errors(batch)
    errors.write.mode("overwrite").parquet(f"{store.table_dir(HOLIDAY_QUARANTINE)}/batch_id={batch_id}")
    add_holidays(store, stg_holidays(holiday_batch(batch, latest_fetch(batch))))


def summary(store: TableStore) -> DataFrame:
    """Days, mean temperatures and rain of each location on holidays and on regular days, as of now."""
    totals = PartitionedTable(store, TOTALS, "_month").read(_TOTALS_ROW)

    def mean(m: str):
        return round_half_away(F.try_divide(F.sum(f"sum_{m}").cast("double"), F.sum(f"n_{m}")), 6)

    return totals.groupBy(*PLACE, "day_type").agg(
        F.sum("days").alias("num_days"),
        mean(MEASURES[0]).alias("avg_max_temp"),
        mean(MEASURES[1]).alias("avg_min_temp"),
        mean(MEASURES[2]).alias("avg_precipitation"),
        F.sum(f"sum_{MEASURES[2]}").cast("double").alias("total_precipitation"),
    )


def run_summary_stream(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint_dir: str,
    known_holidays: DataFrame | None = None,
    weather_files: str = "weather_landing*.parquet",
    holiday_files: str = "holiday_landing*.parquet",
) -> DataFrame:
    """Process all responses of both feeds that landed since the last run, and return the summary.

    The feeds are read one after the other, as both correct the same totals. `known_holidays` are bronze holidays
    that count beside the landed ones.
    """
    store = TableStore(spark, table_root)
    if known_holidays is not None:
        add_holidays(store, stg_holidays(known_holidays))
    feeds = {
        "calendars": (HOLIDAY_LANDING, holiday_files, apply_calendars),
        "weather": (weather_stream.WEATHER_LANDING, weather_files, apply_weather),
    }
    for name, (schema, files, apply) in feeds.items():
        source = spark.readStream.schema(schema).option("pathGlobFilter", files).option("maxFilesPerTrigger", "100")
        writer = source.parquet(landing_dir).writeStream.foreachBatch(lambda df, n, apply=apply: apply(store, df, n))
        query = writer.option("checkpointLocation", f"{checkpoint_dir}/{name}").trigger(availableNow=True).start()
        query.awaitTermination()
    return summary(store)


# The figures after all responses of both feeds.
STREAM_WEATHER_SUMMARY_SQL = f"""
WITH days AS ({weather_stream.STREAM_WEATHER_LANDING_SQL}),
named AS (
  SELECT date, name, countryCode FROM holiday_obs
  UNION ALL SELECT date, name, countryCode FROM ({landed.HOLIDAY_PAYLOAD_ROWS_SQL})
),
holidays AS (
  SELECT DISTINCT CAST(date AS DATE) AS date_key, upper(regexp_replace(countryCode, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g')) AS country_code
  FROM named WHERE date IS NOT NULL AND name IS NOT NULL AND countryCode IS NOT NULL
),
marked AS (
  SELECT d.*, CASE WHEN h.date_key IS NULL THEN 'Regular Day' ELSE 'Holiday' END AS day_type, greatest(precipitation_sum, 0) AS rain
  FROM days d LEFT JOIN holidays h ON d.date_key = h.date_key AND d.country_code = h.country_code
)
SELECT city, country_code, day_type, count(*) AS num_days, round(avg(temperature_2m_max), 6) AS avg_max_temp,
  round(avg(temperature_2m_min), 6) AS avg_min_temp,
  round(avg(CASE WHEN precipitation_sum IS NOT NULL THEN rain END), 6) AS avg_precipitation,
  round(sum(CASE WHEN precipitation_sum IS NOT NULL THEN rain END), 6) AS total_precipitation
FROM marked GROUP BY ALL
"""
