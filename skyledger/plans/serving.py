"""Serving: gold tables and report aliases as SQL views, and column slices for dashboard panels."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import marts

# Short names dashboards use for the gold tables.
REPORT_ALIASES = {
    "summary": "mart_weather_summary",
    "per_holiday": "mart_per_holiday",
    "yearly_trend": "mart_yearly_climate_trends",
    "monthly_trend": "mart_monthly_seasonality",
    "rain_probability": "mart_rain_probability",
    "wettest_holidays": "mart_extreme_weather_events",
    "fact_weather_holiday": "fact_daily_weather",
}

GOLD_TABLES = ["dim_date", "dim_location", "dim_holiday", "fact_daily_weather", *marts.MARTS]


def register_gold_views(gold: Mapping[str, DataFrame]) -> list[str]:
    """Register each gold table under its name and a `gold_` name, plus the report aliases.

    Returns the registered view names. Views are lazy: a query reads only the columns it names.
    """
    names = []
    for table in GOLD_TABLES:
        df = gold[table]
        for view in (table, f"gold_{table}"):
            df.createOrReplaceTempView(view)
            names.append(view)
    for alias, table in REPORT_ALIASES.items():
        gold[table].createOrReplaceTempView(alias)
        names.append(alias)
    return names


def query(spark: SparkSession, sql: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ad-hoc SQL over the registered views with named parameters bound as `:name`."""
    return spark.sql(sql, args=dict(params or {}))


def report_slice(
    mart: DataFrame,
    columns: Mapping[str, str],
    city: str | None = None,
    text_columns: tuple[str, ...] = ("year",),
) -> DataFrame:
    """Pick and relabel mart columns for a panel: {label: source column}, optionally for one city.

    Source columns named in `text_columns` (the year by default) are shown as text.
    """
    rows = mart if city is None else mart.where(F.col("city") == F.lit(city))
    picked = []
    for label, source in columns.items():
        c = F.col(source)
        if source in text_columns:
            c = c.cast("string")
        picked.append(c.alias(label))
    return rows.select(*picked)


# A yearly panel: year as text, city and mean maximum temperature, as in the year-over-year dashboards.
YEARLY_PANEL = {"Year": "year", "City": "city", "Country": "country_code", "Avg Max Temp (C)": "avg_max_temp",
                "Total Rain (mm)": "total_precipitation"}
