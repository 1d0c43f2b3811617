"""Side-by-side views of the marts for dashboard panels.

Each value is the mean of already rounded mart values, rounded again to 1 place, so a pivot agrees with
the mart a reader sees next to it. Day-type columns are fixed (a pivot with a known value list); city
columns are a map from city name to value, so the schema does not depend on the data. A map row holds all
its cities, so panels over very many of them read the same values as rows: `yearly_by_city` and
`monthly_by_city`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import month_label
from skyledger.functions.numeric import raw_mean_rounded

HOLIDAY, REGULAR = "Holiday", "Regular Day"


def _avg_where(cond: Column, value: str) -> Column:
    return raw_mean_rounded(F.when(cond, F.col(value)), 1)


def _day_type_pivot(mart: DataFrame, keys: Sequence[Column | str], value: str, names: tuple[str, str]) -> DataFrame:
    dt = F.col("day_type")
    return mart.groupBy(*keys).agg(
        _avg_where(dt == HOLIDAY, value).alias(names[0]),
        _avg_where(dt == REGULAR, value).alias(names[1]),
    )


def pivot_temp_by_day_type(weather_summary: DataFrame) -> DataFrame:
    """City rows with holiday and regular-day mean maximum temperature (countries of a name merge)."""
    return _day_type_pivot(weather_summary, ["city"], "avg_max_temp", ("holiday_max_temp", "regular_day_max_temp"))


def pivot_rain_by_day_type(rain_probability: DataFrame) -> DataFrame:
    """City rows with holiday and regular-day rain probability."""
    return _day_type_pivot(rain_probability, ["city"], "pct_rainy", ("holiday_rain_pct", "regular_day_rain_pct"))


def _city_map(df: DataFrame, row_key: Column, value: Column, name: str) -> DataFrame:
    """One row per `row_key` with a map from city to the re-rounded mean of `value` over its rows."""
    per_city = df.groupBy(row_key.alias("_row"), "city").agg(raw_mean_rounded(value, 1).alias("_v"))
    return per_city.groupBy("_row").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("city"), F.col("_v")))).alias(name)
    )


def _only(df: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    return df if cities is None else df.where(F.col("city").isin(list(cities)))


def pivot_yearly_temp_by_city(yearly: DataFrame, cities: Sequence[str] | None = None) -> DataFrame:
    """Year rows (as text) with a map from city to mean maximum temperature."""
    out = _city_map(_only(yearly, cities), F.col("year").cast("string"), F.col("avg_max_temp"), "max_temp_by_city")
    return out.withColumnRenamed("_row", "year")


def pivot_yearly_precip_by_city(yearly: DataFrame, cities: Sequence[str] | None = None) -> DataFrame:
    """Year rows (as text) with a map from city to total rain."""
    out = _city_map(
        _only(yearly, cities), F.col("year").cast("string"), F.col("total_precipitation"), "precip_by_city"
    )
    return out.withColumnRenamed("_row", "year")


def pivot_monthly_by_day_type(monthly: DataFrame, city: str) -> DataFrame:
    """For one city name: month rows ('01-Jan' ...) with holiday and regular-day mean maximum temperature."""
    rows = monthly.where(F.col("city") == F.lit(city))
    names = ("holiday_max", "regular_day_max")
    out = _day_type_pivot(rows, [month_label("month").alias("month")], "avg_max_temp", names)
    return out.orderBy("month")


def pivot_monthly_by_city_day_type(monthly: DataFrame, cities: Sequence[str] | None = None) -> DataFrame:
    """Month rows with maps from city to holiday and to regular-day mean maximum temperature."""
    rows = _only(monthly, cities)
    label = month_label("month")
    holiday = _city_map(rows.where(F.col("day_type") == HOLIDAY), label, F.col("avg_max_temp"), "holiday_max_by_city")
    regular = _city_map(rows.where(F.col("day_type") == REGULAR), label, F.col("avg_max_temp"), "regular_max_by_city")
    return (
        holiday.join(regular, "_row", "full")
        .select(F.col("_row").alias("month"), *[_or_empty(name) for name in ("holiday_max_by_city", "regular_max_by_city")])
        .orderBy("month")
    )


def _or_empty(name: str) -> Column:
    """A month without days of a type has an empty map, not a null one."""
    return F.coalesce(F.col(name), F.create_map().cast("map<string,double>")).alias(name)


def yearly_by_city(yearly: DataFrame) -> DataFrame:
    """One row per year and city name with mean maximum temperature and total rain, for any number of cities."""
    return yearly.groupBy(F.col("year").cast("string").alias("year"), "city").agg(
        raw_mean_rounded("avg_max_temp", 1).alias("max_temp"),
        raw_mean_rounded("total_precipitation", 1).alias("precip"),
    )


def monthly_by_city(monthly: DataFrame) -> DataFrame:
    """One row per month and city name with holiday and regular-day mean maximum temperature."""
    keys = [month_label("month").alias("month"), "city"]
    return _day_type_pivot(monthly, keys, "avg_max_temp", ("holiday_max", "regular_day_max"))


def _avg_sql(value: str, cond: str = "TRUE") -> str:
    return f"round(avg(CAST({value} AS DECIMAL(18,4))) FILTER (WHERE {cond}), 1) + 0.0"


_LABEL_SQL = (
    "lpad(CAST(month AS VARCHAR), 2, '0') || '-' || "
    "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month]"
)

# Holiday and regular mean maximum per city, over the summary mart.
PIVOT_TEMP_BY_DAY_TYPE_SQL = f"""
SELECT city, {_avg_sql('avg_max_temp', "day_type = 'Holiday'")} AS holiday_max_temp,
  {_avg_sql('avg_max_temp', "day_type = 'Regular Day'")} AS regular_day_max_temp
FROM mart_weather_summary GROUP BY city
"""

# Holiday and regular rain probability per city, over the rain mart.
PIVOT_RAIN_BY_DAY_TYPE_SQL = f"""
SELECT city, {_avg_sql('pct_rainy', "day_type = 'Holiday'")} AS holiday_rain_pct,
  {_avg_sql('pct_rainy', "day_type = 'Regular Day'")} AS regular_day_rain_pct
FROM mart_rain_probability GROUP BY city
"""

# Year rows with a map of mean maximum per city.
PIVOT_YEARLY_TEMP_BY_CITY_SQL = f"""
SELECT year, map_from_entries(list(struct_pack(k := city, v := val))) AS max_temp_by_city
FROM (SELECT CAST(year AS VARCHAR) AS year, city, {_avg_sql('avg_max_temp')} AS val
      FROM mart_yearly_climate_trends GROUP BY 1, 2) p
GROUP BY year
"""

# Year rows with a map of total rain per city.
PIVOT_YEARLY_PRECIP_BY_CITY_SQL = f"""
SELECT year, map_from_entries(list(struct_pack(k := city, v := val))) AS precip_by_city
FROM (SELECT CAST(year AS VARCHAR) AS year, city, {_avg_sql('total_precipitation')} AS val
      FROM mart_yearly_climate_trends GROUP BY 1, 2) p
GROUP BY year
"""

# The same values with one row per year and city.
YEARLY_BY_CITY_SQL = f"""
SELECT CAST(year AS VARCHAR) AS year, city, {_avg_sql('avg_max_temp')} AS max_temp,
  {_avg_sql('total_precipitation')} AS precip
FROM mart_yearly_climate_trends GROUP BY 1, 2
"""

# Month and city rows, holiday and regular mean maximum.
MONTHLY_BY_CITY_SQL = f"""
SELECT {_LABEL_SQL} AS month, city, {_avg_sql('avg_max_temp', "day_type = 'Holiday'")} AS holiday_max,
  {_avg_sql('avg_max_temp', "day_type = 'Regular Day'")} AS regular_day_max
FROM mart_monthly_seasonality GROUP BY 1, 2
"""

# Month rows for the first city name, holiday and regular mean maximum.
PIVOT_MONTHLY_BY_DAY_TYPE_SQL = f"""
SELECT {_LABEL_SQL} AS month, {_avg_sql('avg_max_temp', "day_type = 'Holiday'")} AS holiday_max,
  {_avg_sql('avg_max_temp', "day_type = 'Regular Day'")} AS regular_day_max
FROM mart_monthly_seasonality WHERE city = (SELECT min(city) FROM stg_weather)
GROUP BY 1 ORDER BY 1
"""

# Month rows with maps of holiday and regular mean maximum per city.
PIVOT_MONTHLY_BY_CITY_DAY_TYPE_SQL = f"""
WITH per_city AS (
  SELECT {_LABEL_SQL} AS month, city, day_type, {_avg_sql('avg_max_temp')} AS val
  FROM mart_monthly_seasonality GROUP BY 1, 2, 3
),
hol AS (SELECT month, map_from_entries(list(struct_pack(k := city, v := val))) AS m
        FROM per_city WHERE day_type = 'Holiday' GROUP BY month),
reg AS (SELECT month, map_from_entries(list(struct_pack(k := city, v := val))) AS m
        FROM per_city WHERE day_type = 'Regular Day' GROUP BY month)
SELECT COALESCE(hol.month, reg.month) AS month, hol.m AS holiday_max_by_city, reg.m AS regular_max_by_city
FROM hol FULL JOIN reg ON hol.month = reg.month
ORDER BY 1
"""
