"""Marts from stored totals: sums and counts that can be added up, whatever loads they come from.

One row of totals covers a location, month, day type and holiday. Means, shares and records of all marts follow
from sums of such rows, exactly as from the fact rows themselves, so a load only adds its own totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType

from skyledger.functions.calendar import month_label
from skyledger.functions.numeric import decimal_sum_rounded, percent, round_half_away
from skyledger.operators.marts import HEAVY_MM, RAIN, RAINY_MM, TMAX, TMIN, day_type

TOTAL_KEYS = ["city", "country_code", "year", "month", "is_holiday", "holiday_name"]


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Totals of the fact rows of each location, month, day type and holiday."""
    measures = [total for m in (TMAX, TMIN, RAIN) for total in (F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_n"))]
    return fact.groupBy(*TOTAL_KEYS).agg(
        F.count(F.lit(1)).alias("days"),
        *measures,
        F.max(TMAX).alias("record_high"),
        F.min(TMIN).alias("record_low"),
        F.count_if(F.col(RAIN) > RAINY_MM).alias("rainy"),
        F.count_if(F.col(RAIN) > HEAVY_MM).alias("heavy"),
    )


def _mean(measure: str, places: int) -> Column:
    """Aggregate: the measure's mean over all rows that the totals cover, rounded half away from zero."""
    numerator, denominator = F.sum(f"{measure}_sum") * 100, F.sum(f"{measure}_n") * 100
    return round_half_away(F.try_divide(numerator.cast(DoubleType()), denominator.cast(DoubleType())), places)


def _days(total: str = "days") -> Column:
    return F.sum(total).cast(IntegerType())


def weather_summary(totals: DataFrame) -> DataFrame:
    return totals.groupBy("city", "country_code", day_type(F.col("is_holiday")).alias("day_type")).agg(
        _days().alias("num_days"),
        _mean(TMAX, 2).alias("avg_max_temp"),
        _mean(TMIN, 2).alias("avg_min_temp"),
        _mean(RAIN, 2).alias("avg_precipitation"),
        decimal_sum_rounded(f"{RAIN}_sum", 2).alias("total_precipitation"),
    )


def per_holiday(totals: DataFrame) -> DataFrame:
    return totals.where("is_holiday").groupBy("city", "country_code", "holiday_name").agg(
        _days().alias("occurrences"),
        _mean(TMAX, 1).alias("avg_max_temp"),
        _mean(TMIN, 1).alias("avg_min_temp"),
        _mean(RAIN, 1).alias("avg_precip"),
        F.round(F.max("record_high"), 1).cast(DecimalType(5, 1)).alias("record_high"),
        F.round(F.min("record_low"), 1).cast(DecimalType(5, 1)).alias("record_low"),
    )


def yearly_climate_trends(totals: DataFrame) -> DataFrame:
    return totals.groupBy("year", "city", "country_code").agg(
        _mean(TMAX, 2).alias("avg_max_temp"),
        _mean(TMIN, 2).alias("avg_min_temp"),
        decimal_sum_rounded(f"{RAIN}_sum", 1).alias("total_precipitation"),
        _days().alias("days_recorded"),
    )


def monthly_seasonality(totals: DataFrame) -> DataFrame:
    means = totals.groupBy("month", "city", "country_code", day_type(F.col("is_holiday")).alias("day_type")).agg(
        _mean(TMAX, 1).alias("avg_max_temp"), _mean(TMIN, 1).alias("avg_min_temp"), _mean(RAIN, 1).alias("avg_precip")
    )
    measures = ["avg_max_temp", "avg_min_temp", "avg_precip"]
    return means.select("month", month_label("month").alias("month_name"), "city", "country_code", "day_type", *measures)


def rain_probability(totals: DataFrame) -> DataFrame:
    counts = totals.groupBy("city", "country_code", day_type(F.col("is_holiday")).alias("day_type")).agg(
        _days().alias("total_days"), _days("rainy").alias("rainy_days"), _days("heavy").alias("heavy_rain_days")
    )
    return counts.select(
        "*",
        percent(F.col("rainy_days"), F.col("total_days")).alias("pct_rainy"),
        percent(F.col("heavy_rain_days"), F.col("total_days")).alias("pct_heavy_rain"),
    )


#: The marts that totals can answer, with the names and columns of those over the fact.
MARTS_FROM_TOTALS = {
    "mart_weather_summary": weather_summary,
    "mart_per_holiday": per_holiday,
    "mart_yearly_climate_trends": yearly_climate_trends,
    "mart_monthly_seasonality": monthly_seasonality,
    "mart_rain_probability": rain_probability,
}
