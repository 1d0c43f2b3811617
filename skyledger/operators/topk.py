"""Top-k and leaderboard reports.

Pooled top-k use `orderBy(...).limit(k)`, which Spark plans as a per-partition top-k followed by a merge
of k rows per partition. The rank is numbered over those k rows only. Per-city top-k filter a
`row_number()` window to `<= k`, which Spark plans with a window group limit: each task keeps only k
rows per city before the shuffle, so a city holding a large share of the rows moves at most k rows per
task. Every order is completed with tie-breaks, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from skyledger.functions.numeric import round_half_away

TMAX, RAIN = "temperature_2m_max", "precipitation_sum"

TOP_COLUMNS = ["date_key", "city", "country_code", "holiday_name", RAIN, TMAX]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of `df` in `order`, numbered 1..k; the numbering window sees only k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast(IntegerType()))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each group in `order`, numbered 1..k within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast(IntegerType())).where(F.col(rank_col) <= k)


def _pooled_holidays(fact: DataFrame, dim_holiday: DataFrame) -> DataFrame:
    names = dim_holiday.select("holiday_id", F.col("holiday_name").alias("_dim_name"))
    return (
        fact.where(F.col("holiday_id") != 0)
        .select("holiday_id", "date_key", "city", "country_code", RAIN, TMAX)
        .join(names, "holiday_id")
        .withColumnRenamed("_dim_name", "holiday_name")
    )


def _tie_breaks(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


def wettest_holidays(fact: DataFrame, dim_holiday: DataFrame, k: int = 5) -> DataFrame:
    """The k wettest holiday observations over all locations, with the dimension's holiday name."""
    order = [F.col(RAIN).desc_nulls_last(), *_tie_breaks("date_key", "city", "country_code", "holiday_name", TMAX)]
    return top_k(_pooled_holidays(fact, dim_holiday), order, k).select("rank", *TOP_COLUMNS)


def hottest_dry_holidays(fact: DataFrame, dim_holiday: DataFrame, k: int = 5) -> DataFrame:
    """The k hottest holiday observations without rain (a missing reading is not dry)."""
    dry = _pooled_holidays(fact, dim_holiday).where(F.col(RAIN) == 0)
    order = [F.col(TMAX).desc_nulls_last(), *_tie_breaks("date_key", "city", "country_code", "holiday_name")]
    return top_k(dry, order, k).select("rank", *TOP_COLUMNS)


PER_CITY_COLUMNS = ["city", "rank", "date_key", "country_code", "holiday_name", RAIN, TMAX]


def wettest_holidays_per_city(fact: DataFrame, k: int = 10, decimals: int | None = None) -> DataFrame:
    """Per city name, the k wettest holiday observations.

    With `decimals` (the dashboard shows k = 5 at 1 place), rain and maximum temperature are rounded half
    away from zero after ranking, as doubles.
    """
    order = [F.col(RAIN).desc_nulls_last(), *_tie_breaks("date_key", "holiday_name", "country_code", TMAX)]
    rows = fact.where(F.col("is_holiday")).select("city", "date_key", "country_code", "holiday_name", RAIN, TMAX)
    top = top_k_per_group(rows, ["city"], order, k).select(*PER_CITY_COLUMNS)
    if decimals is None:
        return top
    return top.withColumns({c: round_half_away(F.col(c), decimals) for c in (RAIN, TMAX)})


def hottest_dry_holidays_per_city(fact: DataFrame, k: int = 5) -> DataFrame:
    """Per city name, the k hottest holiday observations with zero rain."""
    order = [F.col(TMAX).desc_nulls_last(), *_tie_breaks("date_key", "holiday_name", "country_code")]
    rows = (
        fact.where(F.col("is_holiday") & (F.col(RAIN) == 0))
        .select("city", "date_key", "country_code", "holiday_name", RAIN, TMAX)
    )
    return top_k_per_group(rows, ["city"], order, k).select(*PER_CITY_COLUMNS)


def holiday_ranking(per_holiday: DataFrame, city: str | None = None, k: int | None = None) -> DataFrame:
    """Leaderboard of a per-holiday mart: position per city by rounded mean maximum, warmest first.

    Optionally restricted to one city and to the first k positions.
    """
    rows = per_holiday if city is None else per_holiday.where(F.col("city") == F.lit(city))
    order = [F.col("avg_max_temp").desc_nulls_last(), *_tie_breaks("holiday_name", "country_code")]
    ranked = rows.withColumn(
        "position", F.row_number().over(Window.partitionBy("city").orderBy(*order)).cast(IntegerType())
    )
    if k is not None:
        ranked = ranked.where(F.col("position") <= k)
    return ranked.select(
        "city", "country_code", "holiday_name", "occurrences", "avg_max_temp", "avg_precip", "position"
    ).orderBy(F.col("city").asc_nulls_last(), "position")


# Pooled wettest holidays, k = 5.
WETTEST_HOLIDAYS_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, f.date_key, f.city, f.country_code, h.holiday_name,
  f.precipitation_sum, f.temperature_2m_max
FROM fact f JOIN dim_holiday h ON f.holiday_id = h.holiday_id
WHERE f.holiday_id != 0
WINDOW w AS (ORDER BY f.precipitation_sum DESC NULLS LAST, f.date_key, f.city, f.country_code, h.holiday_name,
  f.temperature_2m_max)
QUALIFY rank <= 5
"""

# Pooled hottest holidays without rain, k = 5.
HOTTEST_DRY_HOLIDAYS_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, f.date_key, f.city, f.country_code, h.holiday_name,
  f.precipitation_sum, f.temperature_2m_max
FROM fact f JOIN dim_holiday h ON f.holiday_id = h.holiday_id
WHERE f.holiday_id != 0 AND f.precipitation_sum = 0
WINDOW w AS (ORDER BY f.temperature_2m_max DESC NULLS LAST, f.date_key, f.city, f.country_code, h.holiday_name)
QUALIFY rank <= 5
"""

# Wettest holidays per city, k = 10.
WETTEST_HOLIDAYS_PER_CITY_SQL = """
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY precipitation_sum DESC NULLS LAST, date_key,
    holiday_name, country_code, temperature_2m_max) AS INTEGER) AS rank,
  date_key, country_code, holiday_name, precipitation_sum, temperature_2m_max
FROM fact WHERE is_holiday
QUALIFY rank <= 10
"""

# Hottest dry holidays per city, k = 5.
HOTTEST_DRY_HOLIDAYS_PER_CITY_SQL = """
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY temperature_2m_max DESC NULLS LAST, date_key,
    holiday_name, country_code) AS INTEGER) AS rank,
  date_key, country_code, holiday_name, precipitation_sum, temperature_2m_max
FROM fact WHERE is_holiday AND precipitation_sum = 0
QUALIFY rank <= 5
"""

# Leaderboard of holidays per city over the per-holiday mart.
HOLIDAY_RANKING_SQL = """
SELECT city, country_code, holiday_name, occurrences, avg_max_temp, avg_precip,
  CAST(row_number() OVER (PARTITION BY city ORDER BY avg_max_temp DESC NULLS LAST, holiday_name, country_code)
    AS INTEGER) AS position
FROM mart_per_holiday
ORDER BY city, position
"""
