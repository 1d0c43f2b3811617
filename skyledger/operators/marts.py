"""Gold marts: pre-aggregated holiday-versus-regular-day reports over the daily fact.

Every fact row counts as one day, so days repeated by two holidays or two loads count twice. All are
single group-bys that Spark runs as a partial aggregation before the shuffle, so only one small row per
group and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from skyledger.functions.calendar import month_label
from skyledger.functions.numeric import decimal_sum_rounded, mean_rounded, percent

TMAX, TMIN, RAIN = "temperature_2m_max", "temperature_2m_min", "precipitation_sum"

# Rain thresholds in mm: a day is rainy above RAINY_MM and heavy above HEAVY_MM.
RAINY_MM = 0
HEAVY_MM = 5


def day_type(is_holiday: Column) -> Column:
    """'Holiday' or 'Regular Day'."""
    return F.when(is_holiday, F.lit("Holiday")).otherwise(F.lit("Regular Day"))


def mart_weather_summary(fact: DataFrame) -> DataFrame:
    """Per location and day type: days, mean temperatures and rain (2 places), total rain."""
    return (
        fact.withColumn("day_type", day_type(F.col("is_holiday")))
        .groupBy("city", "country_code", "day_type")
        .agg(
            F.count(F.lit(1)).cast(IntegerType()).alias("num_days"),
            mean_rounded(TMAX, 2).alias("avg_max_temp"),
            mean_rounded(TMIN, 2).alias("avg_min_temp"),
            mean_rounded(RAIN, 2).alias("avg_precipitation"),
            decimal_sum_rounded(RAIN, 2).alias("total_precipitation"),
        )
    )


def mart_per_holiday(fact: DataFrame) -> DataFrame:
    """Per location and holiday: occurrences, means (1 place), record high and record low."""
    return (
        fact.where(F.col("is_holiday"))
        .groupBy("city", "country_code", "holiday_name")
        .agg(
            F.count(F.lit(1)).cast(IntegerType()).alias("occurrences"),
            mean_rounded(TMAX, 1).alias("avg_max_temp"),
            mean_rounded(TMIN, 1).alias("avg_min_temp"),
            mean_rounded(RAIN, 1).alias("avg_precip"),
            F.round(F.max(TMAX), 1).cast(DecimalType(5, 1)).alias("record_high"),
            F.round(F.min(TMIN), 1).cast(DecimalType(5, 1)).alias("record_low"),
        )
    )


def mart_yearly_climate_trends(fact: DataFrame) -> DataFrame:
    """Per year and location: mean temperatures (2 places), total rain (1 place), rows recorded."""
    return fact.groupBy("year", "city", "country_code").agg(
        mean_rounded(TMAX, 2).alias("avg_max_temp"),
        mean_rounded(TMIN, 2).alias("avg_min_temp"),
        decimal_sum_rounded(RAIN, 1).alias("total_precipitation"),
        F.count(F.lit(1)).cast(IntegerType()).alias("days_recorded"),
    )


def mart_monthly_seasonality(fact: DataFrame) -> DataFrame:
    """Per calendar month, location and day type over all years: means to 1 place, label like '01-Jan'."""
    return (
        fact.withColumn("day_type", day_type(F.col("is_holiday")))
        .groupBy("month", "city", "country_code", "day_type")
        .agg(
            mean_rounded(TMAX, 1).alias("avg_max_temp"),
            mean_rounded(TMIN, 1).alias("avg_min_temp"),
            mean_rounded(RAIN, 1).alias("avg_precip"),
        )
        .select(
            "month",
            month_label("month").alias("month_name"),
            "city",
            "country_code",
            "day_type",
            "avg_max_temp",
            "avg_min_temp",
            "avg_precip",
        )
    )


def mart_rain_probability(fact: DataFrame, rainy_mm: float = RAINY_MM, heavy_mm: float = HEAVY_MM) -> DataFrame:
    """Per location and day type: share of rainy and heavy-rain days; a null reading counts as dry."""
    rain = F.col(RAIN)
    return (
        fact.withColumn("day_type", day_type(F.col("is_holiday")))
        .groupBy("city", "country_code", "day_type")
        .agg(
            F.count(F.lit(1)).alias("_total"),
            F.count_if(rain > rainy_mm).alias("_rainy"),
            F.count_if(rain > heavy_mm).alias("_heavy"),
        )
        .select(
            "city",
            "country_code",
            "day_type",
            F.col("_total").cast(IntegerType()).alias("total_days"),
            F.col("_rainy").cast(IntegerType()).alias("rainy_days"),
            F.col("_heavy").cast(IntegerType()).alias("heavy_rain_days"),
            percent(F.col("_rainy"), F.col("_total")).alias("pct_rainy"),
            percent(F.col("_heavy"), F.col("_total")).alias("pct_heavy_rain"),
        )
    )


# Rain categories in mm, from the wettest; a day below all of them (or without a reading) is 'Dry'.
EXTREME_MM = 20
HEAVY_CATEGORY_MM = 10


def rain_category(rain: Column) -> Column:
    """'Extreme Downpour (>20mm)' from 20 mm, 'Heavy Rain (10-20mm)' from 10, 'Light/Moderate Rain' above 0."""
    return (
        F.when(rain >= EXTREME_MM, "Extreme Downpour (>20mm)")
        .when(rain >= HEAVY_CATEGORY_MM, "Heavy Rain (10-20mm)")
        .when(rain > 0, "Light/Moderate Rain")
        .otherwise("Dry")
    )


def extreme_weather_events(fact: DataFrame) -> DataFrame:
    """Every holiday row with its rain category."""
    return fact.where(F.col("is_holiday")).select(
        "date_key",
        "city",
        "country_code",
        "holiday_name",
        F.col(RAIN).alias("precipitation_mm"),
        F.col(TMAX).alias("max_temp_c"),
        F.col(TMIN).alias("min_temp_c"),
        rain_category(F.col(RAIN)).alias("rain_category"),
    )


def mart_extreme_weather_events(fact: DataFrame) -> DataFrame:
    """Every holiday row with its rain category, wettest first (missing rain last).

    Most days are dry, so the order goes on by day and location; otherwise one task would sort all dry days.
    """
    wettest_first = F.col("precipitation_mm").desc_nulls_last()
    return extreme_weather_events(fact).orderBy(wettest_first, "date_key", "city", "country_code", "holiday_name")


MARTS = {
    "mart_weather_summary": mart_weather_summary,
    "mart_per_holiday": mart_per_holiday,
    "mart_yearly_climate_trends": mart_yearly_climate_trends,
    "mart_monthly_seasonality": mart_monthly_seasonality,
    "mart_rain_probability": mart_rain_probability,
    "mart_extreme_weather_events": mart_extreme_weather_events,
}

_DAY_TYPE_SQL = "CASE WHEN is_holiday THEN 'Holiday' ELSE 'Regular Day' END"

# Holiday versus regular days per location.
MART_WEATHER_SUMMARY_SQL = f"""
SELECT city, country_code, {_DAY_TYPE_SQL} AS day_type, CAST(count(*) AS INTEGER) AS num_days,
  round(avg(temperature_2m_max), 2) + 0.0 AS avg_max_temp,
  round(avg(temperature_2m_min), 2) + 0.0 AS avg_min_temp,
  round(avg(precipitation_sum), 2) + 0.0 AS avg_precipitation,
  CAST(round(sum(precipitation_sum), 2) AS DECIMAL(38,2)) AS total_precipitation
FROM fact GROUP BY 1, 2, 3
"""

# Weather per holiday and location.
MART_PER_HOLIDAY_SQL = """
SELECT city, country_code, holiday_name, CAST(count(*) AS INTEGER) AS occurrences,
  round(avg(temperature_2m_max), 1) + 0.0 AS avg_max_temp,
  round(avg(temperature_2m_min), 1) + 0.0 AS avg_min_temp,
  round(avg(precipitation_sum), 1) + 0.0 AS avg_precip,
  CAST(round(max(temperature_2m_max), 1) AS DECIMAL(5,1)) AS record_high,
  CAST(round(min(temperature_2m_min), 1) AS DECIMAL(5,1)) AS record_low
FROM fact WHERE is_holiday GROUP BY 1, 2, 3
"""

# Yearly climate per location.
MART_YEARLY_CLIMATE_TRENDS_SQL = """
SELECT year, city, country_code,
  round(avg(temperature_2m_max), 2) + 0.0 AS avg_max_temp,
  round(avg(temperature_2m_min), 2) + 0.0 AS avg_min_temp,
  CAST(round(sum(precipitation_sum), 1) AS DECIMAL(38,1)) AS total_precipitation,
  CAST(count(*) AS INTEGER) AS days_recorded
FROM fact GROUP BY 1, 2, 3
"""

# Seasonality per month, location and day type.
MART_MONTHLY_SEASONALITY_SQL = f"""
SELECT month,
  lpad(CAST(month AS VARCHAR), 2, '0') || '-' ||
    ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
  city, country_code, {_DAY_TYPE_SQL} AS day_type,
  round(avg(temperature_2m_max), 1) + 0.0 AS avg_max_temp,
  round(avg(temperature_2m_min), 1) + 0.0 AS avg_min_temp,
  round(avg(precipitation_sum), 1) + 0.0 AS avg_precip
FROM fact GROUP BY month, city, country_code, day_type
"""

# Chance of rain and heavy rain per location and day type.
MART_RAIN_PROBABILITY_SQL = f"""
SELECT city, country_code, {_DAY_TYPE_SQL} AS day_type,
  CAST(count(*) AS INTEGER) AS total_days,
  CAST(count(*) FILTER (WHERE precipitation_sum > 0) AS INTEGER) AS rainy_days,
  CAST(count(*) FILTER (WHERE precipitation_sum > 5) AS INTEGER) AS heavy_rain_days,
  round(100.0 * count(*) FILTER (WHERE precipitation_sum > 0) / count(*), 1) + 0.0 AS pct_rainy,
  round(100.0 * count(*) FILTER (WHERE precipitation_sum > 5) / count(*), 1) + 0.0 AS pct_heavy_rain
FROM fact GROUP BY 1, 2, 3
"""

# Holiday observations with a rain category.
MART_EXTREME_WEATHER_EVENTS_SQL = """
SELECT date_key, city, country_code, holiday_name,
  precipitation_sum AS precipitation_mm, temperature_2m_max AS max_temp_c, temperature_2m_min AS min_temp_c,
  CASE WHEN precipitation_sum >= 20 THEN 'Extreme Downpour (>20mm)'
       WHEN precipitation_sum >= 10 THEN 'Heavy Rain (10-20mm)'
       WHEN precipitation_sum > 0 THEN 'Light/Moderate Rain'
       ELSE 'Dry' END AS rain_category
FROM fact WHERE is_holiday
ORDER BY precipitation_sum DESC NULLS LAST
"""
