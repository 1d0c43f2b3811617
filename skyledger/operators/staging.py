"""Silver staging: clean the bronze weather and holiday tables.

Both steps keep every row that carries a key, normalise location text, cast measures to fixed decimals
and drop exact copies. Copies that differ only in load lineage stay, so a day loaded twice appears twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.functions.numeric import to_decimal_half_away
from skyledger.functions.text import country, trim_spaces

TEMP_TYPE = DecimalType(5, 2)
PRECIP_TYPE = DecimalType(6, 2)


def stg_weather(weather: DataFrame) -> DataFrame:
    """Clean bronze weather.

    Drops rows without a day or city, trims the city, trims and upper-cases the country, casts the
    temperatures to DECIMAL(5,2) and rain to DECIMAL(6,2), turns negative rain into 0, flags rows whose
    maximum is below the minimum (or missing) and removes exact copies.
    """
    tmax, tmin, rain = F.col("temperature_2m_max"), F.col("temperature_2m_min"), F.col("precipitation_sum")
    rain_dec = to_decimal_half_away(rain, 6, 2)
    return (
        weather.where(F.col("time").isNotNull() & F.col("city").isNotNull())
        .select(
            F.to_date("time").alias("date_key"),
            trim_spaces("city").alias("city"),
            country("country_code").alias("country_code"),
            to_decimal_half_away(tmax, 5, 2).alias("temperature_2m_max"),
            to_decimal_half_away(tmin, 5, 2).alias("temperature_2m_min"),
            F.when(rain < 0, F.lit(0).cast(PRECIP_TYPE)).otherwise(rain_dec).alias("precipitation_sum"),
            F.coalesce(tmax >= tmin, F.lit(False)).alias("is_valid_temp_range"),
            "_source_system",
            "_batch_id",
            "_ingested_at",
        )
        .distinct()
    )


def stg_weather_keys(weather: DataFrame) -> DataFrame:
    """The (date_key, city, country_code) of every cleaned weather row, copies not removed.

    Distinct days or locations of these keys are those of `stg_weather`, without deduplicating whole rows.
    """
    return weather.where(F.col("time").isNotNull() & F.col("city").isNotNull()).select(
        F.to_date("time").alias("date_key"),
        trim_spaces("city").alias("city"),
        country("country_code").alias("country_code"),
    )



def stg_holidays(holidays: DataFrame) -> DataFrame:
    """Clean bronze holidays.

    Drops rows without a date or country, trims names, falls back to the English name when the local
    name is missing, defaults the type to 'Public' (an empty type stays empty), upper-cases the country
    and removes exact copies.
    """
    name = trim_spaces("name")
    return (
        holidays.where(F.col("date").isNotNull() & F.col("countryCode").isNotNull())
        .select(
            F.to_date("date").alias("date_key"),
            name.alias("holiday_name"),
            F.coalesce(trim_spaces("localName"), name).alias("local_name"),
            country("countryCode").alias("country_code"),
            F.col("global").alias("is_global"),
            F.coalesce(F.col("types"), F.lit("Public")).alias("holiday_type"),
            "_source_system",
            "_batch_id",
            "_ingested_at",
        )
        .distinct()
    )


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g')"


# Cleaned bronze weather, one row per distinct cleaned reading.
STG_WEATHER_SQL = f"""
SELECT DISTINCT
  CAST(time AS DATE) AS date_key,
  {_trim_sql('city')} AS city,
  upper({_trim_sql('country_code')}) AS country_code,
  CAST(temperature_2m_max AS DECIMAL(5,2)) AS temperature_2m_max,
  CAST(temperature_2m_min AS DECIMAL(5,2)) AS temperature_2m_min,
  CAST(CASE WHEN precipitation_sum < 0 THEN 0 ELSE CAST(precipitation_sum AS DECIMAL(6,2)) END
       AS DECIMAL(6,2)) AS precipitation_sum,
  COALESCE(temperature_2m_max >= temperature_2m_min, false) AS is_valid_temp_range,
  _source_system, _batch_id, _ingested_at
FROM weather_obs
WHERE time IS NOT NULL AND city IS NOT NULL
"""

# Cleaned bronze holidays, one row per distinct cleaned holiday.
STG_HOLIDAYS_SQL = f"""
SELECT DISTINCT
  CAST(date AS DATE) AS date_key,
  {_trim_sql('name')} AS holiday_name,
  COALESCE({_trim_sql('localName')}, {_trim_sql('name')}) AS local_name,
  upper({_trim_sql('countryCode')}) AS country_code,
  global AS is_global,
  COALESCE(types, 'Public') AS holiday_type,
  _source_system, _batch_id, _ingested_at
FROM holiday_obs
WHERE date IS NOT NULL AND countryCode IS NOT NULL
"""
