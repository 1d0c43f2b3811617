"""Silver enrichment and the gold star schema: date, location and holiday dimensions and the daily fact.

Holiday calendars and the dimensions are small next to the weather rows, so Spark broadcasts them while their
size allows it, and the weather side stays in place. Row ids are assigned by range partitioning (see
`ordering`), never by a window over one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from skyledger.functions.calendar import day_name, is_weekend, iso_weekday, temperate_season
from skyledger.operators.ordering import sequential_ids
from skyledger.operators.staging import STG_HOLIDAYS_SQL, STG_WEATHER_SQL

MEASURES = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum"]


def holiday_enrichment(
    stg_weather: DataFrame, stg_holidays: DataFrame
) -> DataFrame:
    """Silver table: each cleaned weather row left-joined to its country's holidays on that day.

    Two holidays on one day, or one holiday loaded twice, repeat the weather row. Regional holidays count
    for the whole country. Calendar parts use ISO weekdays (Monday 1 ... Sunday 7).
    """
    holidays = stg_holidays.select(
        "date_key",
        "country_code",
        F.col("holiday_name").alias("_h_name"),
        F.col("local_name").alias("_h_local"),
        F.col("holiday_type").alias("_h_type"),
        F.col("is_global").alias("_h_global"),
    )
    d = F.col("date_key")
    return stg_weather.join(holidays, ["date_key", "country_code"], "left").select(
        "date_key",
        "city",
        "country_code",
        *MEASURES,
        "is_valid_temp_range",
        F.year(d).cast(LongType()).alias("year"),
        F.month(d).cast(LongType()).alias("month"),
        F.dayofmonth(d).cast(LongType()).alias("day"),
        iso_weekday(d).cast(LongType()).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        F.col("_h_name").isNotNull().alias("is_holiday"),
        F.coalesce(F.col("_h_name"), F.lit("Not a Holiday")).alias("holiday_name"),
        F.col("_h_local").alias("local_name"),
        F.col("_h_type").alias("holiday_type"),
        F.coalesce(F.col("_h_global"), F.lit(False)).alias("is_global_holiday"),
        "_batch_id",
        "_ingested_at",
    )


def dim_date(stg_weather: DataFrame) -> DataFrame:
    """Date dimension over the observed days only (gaps stay), with calendar parts and temperate season."""
    d = F.col("date_key")
    return stg_weather.select("date_key").distinct().select(
        d,
        F.year(d).cast(IntegerType()).alias("year"),
        F.month(d).cast(IntegerType()).alias("month"),
        F.dayofmonth(d).cast(IntegerType()).alias("day"),
        iso_weekday(d).cast(IntegerType()).alias("day_of_week"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
        temperate_season(F.month(d)).alias("season_temperate"),
    )


# Time zone and climate zone of the countries the dimension knows; other countries get the defaults.
TIMEZONES = {"GB": "Europe/London", "PH": "Asia/Manila"}
CLIMATE_ZONES = {"GB": "Temperate Oceanic", "PH": "Tropical Monsoon"}
DEFAULT_TIMEZONE = "UTC"
DEFAULT_CLIMATE_ZONE = "Unknown"


def _lookup(key: Column, table: dict[str, str], default: str) -> Column:
    expr = None
    for k, v in table.items():
        expr = F.when(key == k, v) if expr is None else expr.when(key == k, v)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def dim_location(stg_weather: DataFrame) -> DataFrame:
    """Location dimension: distinct (city, country) pairs, numbered 1.. by city then country (nulls last).

    The pairs are distinct, so the dense rank equals a gap-free row number, computed without a
    single-partition window.
    """
    pairs = stg_weather.select("city", "country_code").distinct()
    order = [F.col("city").asc_nulls_last(), F.col("country_code").asc_nulls_last()]
    return location_members(sequential_ids(pairs, order, order, "location_id"))


def location_members(numbered: DataFrame) -> DataFrame:
    """Members of the location dimension from numbered (city, country_code) pairs."""
    cc = F.col("country_code")
    return numbered.select(
        F.col("location_id").cast(IntegerType()).alias("location_id"),
        F.col("city").alias("city_name"),
        cc,
        _lookup(cc, TIMEZONES, DEFAULT_TIMEZONE).alias("timezone"),
        _lookup(cc, CLIMATE_ZONES, DEFAULT_CLIMATE_ZONE).alias("climate_zone"),
    )


# The member every fact row without a holiday points to.
DEFAULT_HOLIDAY = (0, "No Holiday", "No Holiday", "ALL", True, "None")

DIM_HOLIDAY_SCHEMA = StructType(
    [
        StructField("holiday_id", IntegerType(), True),
        StructField("holiday_name", StringType(), True),
        StructField("local_name", StringType(), True),
        StructField("country_code", StringType(), True),
        StructField("is_global", BooleanType(), True),
        StructField("holiday_type", StringType(), True),
    ]
)


def dim_holiday(stg_holidays: DataFrame) -> DataFrame:
    """Holiday dimension: distinct holiday variants, id = dense rank by (country, name), plus member 0.

    Variants of one name in one country (a changed flag or type) share an id, so the id is not unique;
    the quality report shows it. The calendar is bounded by countries x years, not by the weather data,
    so ranking its distinct names in one window is cheap.
    """
    names = stg_holidays.select("country_code", "holiday_name").distinct()
    ranked = names.withColumn(
        "holiday_id",
        F.dense_rank()
        .over(Window.orderBy(F.col("country_code").asc_nulls_last(), F.col("holiday_name").asc_nulls_last()))
        .cast(IntegerType()),
    )
    return holiday_members(stg_holidays, ranked)


def holiday_members(stg_holidays: DataFrame, ids: DataFrame) -> DataFrame:
    """Members of the holiday dimension: all variants with the id of their (country_code, holiday_name), and member 0."""
    variants = stg_holidays.select("holiday_name", "local_name", "country_code", "is_global", "holiday_type").distinct()
    v, r = variants.alias("v"), ids.alias("r")
    joined = v.join(
        r,
        F.col("v.country_code").eqNullSafe(F.col("r.country_code"))
        & F.col("v.holiday_name").eqNullSafe(F.col("r.holiday_name")),
    ).select(
        "r.holiday_id", "v.holiday_name", "v.local_name", "v.country_code", "v.is_global", "v.holiday_type"
    )
    default = stg_holidays.sparkSession.createDataFrame([DEFAULT_HOLIDAY], DIM_HOLIDAY_SCHEMA)
    return joined.unionByName(default)


FACT_TABLE = "fact_daily_weather"
FACT_COLUMNS = [
    "fact_id",
    "date_key",
    "location_id",
    "holiday_id",
    "city",
    "country_code",
    *MEASURES,
    "is_holiday",
    "holiday_name",
    "is_weekend",
    "year",
    "month",
]


def fact_daily_weather(
    silver: DataFrame, dim_location: DataFrame, dim_holiday: DataFrame
) -> DataFrame:
    """Daily weather fact with surrogate keys and a gap-free row id in (date, city) order.

    Rows whose (city, country) has no location (a null country) drop out of the inner join. Holiday
    variants repeat a day. Rows without a holiday get id 0. The id order is completed with every other
    column, so equal rows are the only ones whose ids may swap.
    """
    joined = fact_rows(silver, dim_location, dim_holiday)
    order = [
        F.col(c).asc_nulls_last()
        for c in ["date_key", "city", "country_code", "holiday_id", "holiday_name", "is_holiday", *MEASURES]
    ]
    # All sort columns are range keys, so the rows of one day spread over as many tasks as they need.
    return sequential_ids(joined, order, order, "fact_id").select(*FACT_COLUMNS)


def fact_rows(silver: DataFrame, dim_location: DataFrame, dim_holiday: DataFrame) -> DataFrame:
    """The fact without its row id: silver rows with the keys of their location and holiday."""
    locations = dim_location.select("location_id", F.col("city_name").alias("city"), "country_code")
    holidays = dim_holiday.select(F.col("holiday_id").alias("_dim_holiday_id"), "holiday_name", "country_code")
    return (
        silver.join(locations, ["city", "country_code"], "inner")
        .join(holidays, ["holiday_name", "country_code"], "left")
        .withColumn("holiday_id", F.coalesce(F.col("_dim_holiday_id"), F.lit(0)).cast(IntegerType()))
        .drop("_dim_holiday_id")
        .select([c for c in FACT_COLUMNS if c != "fact_id"])
    )


STAR_JOIN_COLUMNS = [
    "fact_id",
    "date_key",
    "city",
    "country_code",
    *MEASURES,
    "day_name",
    "season_temperate",
    "holiday_id",
    "holiday_name",
    "local_name",
    "holiday_type",
    "is_global",
]


def star_join(fact: DataFrame, dim_date: DataFrame, dim_holiday: DataFrame) -> DataFrame:
    """The fact widened with day name, season and holiday attributes (an id held twice doubles a row)."""
    dates = dim_date.select("date_key", "day_name", "season_temperate")
    holidays = dim_holiday.select(
        "holiday_id",
        F.col("holiday_name").alias("_dim_name"),
        "local_name",
        "holiday_type",
        "is_global",
    )
    return (
        fact.drop("holiday_name")
        .join(dates, "date_key")
        .join(holidays, "holiday_id")
        .withColumnRenamed("_dim_name", "holiday_name")
        .select(*STAR_JOIN_COLUMNS)
    )


def holiday_months(fact: DataFrame) -> DataFrame:
    """Distinct calendar months that hold at least one holiday row (at most 12 rows)."""
    return fact.where(F.col("holiday_id") != 0).select("month").distinct()


def holiday_month_filter(fact: DataFrame) -> DataFrame:
    """Fact rows in months that hold any holiday, in any year or city; repeated rows stay."""
    months = F.broadcast(holiday_months(fact))  # at most 12 month numbers
    return fact.join(months, "month", "left_semi").select(
        "date_key", "city", "country_code", "holiday_id", "month", *MEASURES
    )


CITY_TIMELINE_COLUMNS = [
    "date_key",
    "city",
    "country_code",
    *MEASURES,
    "year",
    "month",
    "is_weekend",
    "holiday_name",
    "is_holiday",
]


def city_timeline(fact: DataFrame, city: str) -> DataFrame:
    """All fact rows of one city name (every country that has it), in date order."""
    return (
        fact.where(F.col("city") == F.lit(city))
        .select(*CITY_TIMELINE_COLUMNS)
        .orderBy(F.col("date_key").asc_nulls_last())
    )


# Silver: cleaned weather joined to same-day holidays of its country.
SILVER_SQL = """
SELECT w.date_key, w.city, w.country_code,
  w.temperature_2m_max, w.temperature_2m_min, w.precipitation_sum, w.is_valid_temp_range,
  CAST(year(w.date_key) AS BIGINT) AS year, CAST(month(w.date_key) AS BIGINT) AS month,
  CAST(day(w.date_key) AS BIGINT) AS day, CAST(isodow(w.date_key) AS BIGINT) AS day_of_week,
  isodow(w.date_key) IN (6, 7) AS is_weekend,
  h.holiday_name IS NOT NULL AS is_holiday,
  COALESCE(h.holiday_name, 'Not a Holiday') AS holiday_name,
  h.local_name, h.holiday_type,
  COALESCE(h.is_global, false) AS is_global_holiday,
  w._batch_id, w._ingested_at
FROM stg_weather w
LEFT JOIN stg_holidays h ON w.date_key = h.date_key AND w.country_code = h.country_code
"""

# Date dimension over observed days.
DIM_DATE_SQL = """
SELECT date_key,
  CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
  CAST(day(date_key) AS INTEGER) AS day, CAST(isodow(date_key) AS INTEGER) AS day_of_week,
  dayname(date_key) AS day_name, isodow(date_key) IN (6, 7) AS is_weekend,
  CASE WHEN month(date_key) IN (12, 1, 2) THEN 'Winter'
       WHEN month(date_key) BETWEEN 3 AND 5 THEN 'Spring'
       WHEN month(date_key) BETWEEN 6 AND 8 THEN 'Summer'
       ELSE 'Autumn' END AS season_temperate
FROM (SELECT DISTINCT date_key FROM stg_weather) d
"""

# Location dimension with dense-rank ids.
DIM_LOCATION_SQL = """
SELECT CAST(dense_rank() OVER (ORDER BY city ASC NULLS LAST, country_code ASC NULLS LAST) AS INTEGER) AS location_id,
  city AS city_name, country_code,
  CASE country_code WHEN 'GB' THEN 'Europe/London' WHEN 'PH' THEN 'Asia/Manila' ELSE 'UTC' END AS timezone,
  CASE country_code WHEN 'GB' THEN 'Temperate Oceanic' WHEN 'PH' THEN 'Tropical Monsoon' ELSE 'Unknown' END
    AS climate_zone
FROM (SELECT DISTINCT city, country_code FROM stg_weather) d
"""

# Holiday dimension: variants ranked by (country, name) plus the default member 0.
DIM_HOLIDAY_SQL = """
SELECT CAST(dense_rank() OVER (ORDER BY country_code ASC NULLS LAST, holiday_name ASC NULLS LAST) AS INTEGER)
    AS holiday_id,
  holiday_name, local_name, country_code, is_global, holiday_type
FROM (SELECT DISTINCT holiday_name, local_name, country_code, is_global, holiday_type FROM stg_holidays) v
UNION ALL
SELECT 0, 'No Holiday', 'No Holiday', 'ALL', true, 'None'
"""

# Daily fact with surrogate keys; the row id follows (date, city) and then every other column.
FACT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY s.date_key, s.city, s.country_code, COALESCE(h.holiday_id, 0),
    s.holiday_name, s.is_holiday, s.temperature_2m_max, s.temperature_2m_min, s.precipitation_sum) AS BIGINT)
    AS fact_id,
  s.date_key, l.location_id, CAST(COALESCE(h.holiday_id, 0) AS INTEGER) AS holiday_id,
  s.city, s.country_code, s.temperature_2m_max, s.temperature_2m_min, s.precipitation_sum,
  s.is_holiday, s.holiday_name, s.is_weekend, s.year, s.month
FROM silver s
JOIN dim_location l ON s.city = l.city_name AND s.country_code = l.country_code
LEFT JOIN dim_holiday h ON s.holiday_name = h.holiday_name AND s.country_code = h.country_code
"""

# Common table expressions from bronze to the gold star schema, in dependency order.
GOLD_CTES = [
    ("stg_weather", STG_WEATHER_SQL),
    ("stg_holidays", STG_HOLIDAYS_SQL),
    ("silver", SILVER_SQL),
    ("dim_date", DIM_DATE_SQL),
    ("dim_location", DIM_LOCATION_SQL),
    ("dim_holiday", DIM_HOLIDAY_SQL),
    ("fact", FACT_SQL),
]

# The widened fact with date and holiday attributes.
STAR_JOIN_SQL = """
SELECT f.fact_id, f.date_key, f.city, f.country_code,
  f.temperature_2m_max, f.temperature_2m_min, f.precipitation_sum,
  d.day_name, d.season_temperate, h.holiday_id, h.holiday_name, h.local_name, h.holiday_type, h.is_global
FROM fact f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_holiday h ON f.holiday_id = h.holiday_id
"""

# Daily rows of the default city: the first city name in code-point order.
CITY_TIMELINE_SQL = """
SELECT date_key, city, country_code, temperature_2m_max, temperature_2m_min, precipitation_sum,
  year, month, is_weekend, holiday_name, is_holiday
FROM fact WHERE city = (SELECT min(city) FROM stg_weather)
ORDER BY date_key
"""

# Fact rows in months that hold a holiday.
HOLIDAY_MONTH_FILTER_SQL = """
SELECT date_key, city, country_code, holiday_id, month, temperature_2m_max, temperature_2m_min, precipitation_sum
FROM fact WHERE month IN (SELECT month FROM fact WHERE holiday_id != 0)
"""
