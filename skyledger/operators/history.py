"""The stored history: one current reading per location and day, with the holidays of that day.

Readings come from bronze loads and from newly landed responses. The one loaded last counts. All analyses
here need one row per location and day, so several holidays or loads never count a day twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numeric import RAW_DECIMAL, percent, raw_mean_rounded, round_half_away
from skyledger.functions.text import country, trim_spaces

MEASURES = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum"]
PLACE = ["city", "country_code"]
KEY = ["date_key", *PLACE]


def readings(rows: DataFrame, loaded_at: str, response_id: Column) -> DataFrame:
    """Readings by cleaned key with the time they were loaded; rows without a day, city or country go."""
    return rows.where("time is not null and city is not null and country_code is not null").select(
        F.to_date("time").alias("date_key"),
        trim_spaces("city").alias("city"),
        country("country_code").alias("country_code"),
        F.col(loaded_at).alias("loaded_at"),
        response_id.cast("long").alias("response_id"),
        *MEASURES,
    )


def latest(found: DataFrame) -> DataFrame:
    """The reading of each key that was loaded last, as a whole; then the highest response, then values.

    The readings of a location are brought together first. So the tasks that read or parse them have nothing to sort,
    and what is done for each location afterwards finds its days in one place.
    """
    order = ["loaded_at", "response_id", *MEASURES]
    newest = found.repartition(*PLACE).groupBy(*KEY).agg(F.max(F.struct(*order)).alias("newest"))
    return newest.select(*KEY, "newest.*")


def holiday_calendar(stg_holidays: DataFrame) -> DataFrame:
    """The distinct named holidays: date_key, country_code, holiday_name."""
    return stg_holidays.where("holiday_name is not null").select("date_key", "country_code", "holiday_name").distinct()


def without_negative_rain(current: DataFrame) -> DataFrame:
    """Readings with negative rain as 0."""
    return current.withColumn("precipitation_sum", F.when(F.col("precipitation_sum") < 0, 0.0).otherwise(F.col("precipitation_sum")))


def city_days(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Current readings with negative rain as 0 and the sorted names of the day's holidays."""
    names = calendar.groupBy("date_key", "country_code").agg(F.array_sort(F.collect_set("holiday_name")).alias("names"))
    return without_negative_rain(current).join(names, ["date_key", "country_code"], "left").select(
        *KEY,
        *MEASURES,
        F.col("names").isNotNull().alias("is_holiday"),
        F.coalesce("names", F.array().cast("array<string>")).alias("holiday_names"),
        "loaded_at",
    )


def seasonal_year_anomalies(days: DataFrame) -> DataFrame:
    """How warm and wet each year of a location was against the usual values of the months it covers.

    The usual value of a month is the mean over all years. Days are first summed up by month, so the means
    and the differences come from one small table.
    """
    sums = {f"sum_{m}": F.sum(F.col(m).cast(RAW_DECIMAL)).cast("double") for m in MEASURES}
    counts = {f"n_{m}": F.count(m) for m in MEASURES}
    months = days.groupBy(*PLACE, F.year("date_key").alias("year"), F.month("date_key").alias("month")).agg(
        F.count("*").alias("days"), *[c.alias(n) for n, c in (sums | counts).items()]
    )
    all_years = Window.partitionBy(*PLACE, "month")
    usual = {
        f"usual_{m}": F.col(f"n_{m}") * F.try_divide(F.sum(f"sum_{m}").over(all_years), F.sum(f"n_{m}").over(all_years))
        for m in MEASURES
    }

    def anomaly(m: str) -> Column:
        return round_half_away(F.try_divide(F.sum(F.col(f"sum_{m}") - F.col(f"usual_{m}")), F.sum(f"n_{m}")), 6)

    rain = MEASURES[2]
    return (
        months.withColumns(usual)
        .groupBy("year", *PLACE)
        .agg(
            F.sum("days").alias("days"),
            anomaly(MEASURES[0]).alias("max_temp_anomaly"),
            anomaly(MEASURES[1]).alias("min_temp_anomaly"),
            round_half_away(F.try_divide(F.sum(f"sum_{rain}"), F.sum(f"usual_{rain}")), 6).alias("precipitation_ratio"),
        )
    )


def long_weekends(calendar: DataFrame) -> DataFrame:
    """Runs of three and more days off in a country that hold a holiday, with the holidays' names.

    Every weekend in such a run touches a holiday, so only weekends near holidays are looked at.
    """
    near = F.explode(F.sequence(F.date_sub("date_key", 2), F.date_add("date_key", 2)))
    weekends = calendar.select(near.alias("date_key"), "country_code", F.lit(None).cast("string").alias("holiday_name"))
    off = calendar.unionByName(weekends.where(F.weekday("date_key") >= 5)).groupBy("country_code", "date_key")
    off = off.agg(F.collect_set("holiday_name").alias("names"))
    place = F.row_number().over(Window.partitionBy("country_code").orderBy("date_key"))
    return (
        off.withColumn("run", F.date_sub("date_key", place))
        .groupBy("country_code", "run")
        .agg(
            F.min("date_key").alias("start_date"),
            F.max("date_key").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("holiday_names"),
        )
        .where((F.col("days") >= 3) & (F.size("holiday_names") > 0))
        .drop("run")
    )


def long_weekend_weather(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weather of each location over the long weekends of its country that it has readings for."""
    runs = long_weekends(calendar)
    dates = runs.select("country_code", "start_date", F.explode(F.sequence("start_date", "end_date")).alias("date_key"))
    rain = F.col("precipitation_sum")
    seen = (
        days.join(dates, ["country_code", "date_key"])
        .groupBy(*PLACE, "start_date")
        .agg(
            F.count("*").alias("observed_days"),
            raw_mean_rounded("temperature_2m_max", 6).alias("avg_max_temp"),
            F.sum(rain.cast(RAW_DECIMAL)).cast("double").alias("total_precipitation"),
            F.count_if(rain == 0).alias("dry_days"),
        )
    )
    return seen.join(runs, ["country_code", "start_date"]).select(
        *PLACE, "start_date", "end_date", "days", "holiday_names",
        "observed_days", "avg_max_temp", "total_precipitation", "dry_days",
    )


def matched_holiday_effect(days: DataFrame, window: int = 15) -> DataFrame:
    """Mean difference between a holiday and the regular days at most `window` days away, by measure.

    The season thus plays no part. A standard error and t value tell whether the difference is more than chance.
    """
    around = Window.partitionBy(*PLACE).orderBy(F.unix_date("date_key")).rangeBetween(-window, window)

    def difference(m: str) -> Column:
        regular = F.when(~F.col("is_holiday"), F.col(m)).cast(RAW_DECIMAL)
        total, n = F.sum(regular).over(around).cast("double"), F.count(regular).over(around)
        return F.col(m) - F.try_divide(total, n)

    compared = days.select(*PLACE, "is_holiday", *[difference(m).alias(m) for m in MEASURES]).where("is_holiday")
    long = compared.unpivot(PLACE, MEASURES, "measure", "difference").where("difference is not null")
    error = F.stddev_samp("difference") / F.sqrt(F.count("*"))
    effect = long.groupBy(*PLACE, "measure").agg(
        F.count("*").alias("holidays"),
        round_half_away(F.avg("difference"), 6).alias("mean_difference"),
        round_half_away(error, 6).alias("std_error"),
    )
    return effect.withColumn("t_value", round_half_away(F.try_divide("mean_difference", "std_error"), 6))


def holiday_outlook(days: DataFrame, calendar: DataFrame, as_of: dt.date, window: int = 7) -> DataFrame:
    """Weather to expect on each holiday after `as_of`, from earlier days at most `window` days off its date.

    Holidays name their days of the year once for leap years and once for others, and readings are joined on
    these. `window` must be below 50 days, so that no span reaches both New Year and the end of February.
    """
    if not 0 <= window < 50:
        raise ValueError("window must be from 0 to 49 days")
    leap = F.explode(F.array(F.lit(False), F.lit(True)))
    coming = calendar.where(F.col("date_key") > F.lit(as_of)).select("*", leap.alias("leap"))
    month = F.make_date(F.when(F.col("leap"), 2024).otherwise(2023), F.month("date_key"), F.lit(1))
    day = F.date_add(month, F.least(F.dayofmonth("date_key"), F.dayofmonth(F.last_day(month))) - 1)
    near = coming.withColumn("near", F.explode(F.sequence(F.date_sub(day, window), F.date_add(day, window))))
    near = near.withColumns({"month": F.month("near"), "day": F.dayofmonth("near")}).drop("near")
    february = F.make_date(F.year("date_key"), F.lit(2), F.lit(1))
    past = days.where(F.col("date_key") <= F.lit(as_of)).select(
        *PLACE,
        *MEASURES,
        (F.dayofmonth(F.last_day(february)) == 29).alias("leap"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day"),
    )
    rows, rain = F.count("*"), F.col("precipitation_sum")
    return (
        past.join(near, ["country_code", "leap", "month", "day"])
        .groupBy("date_key", *PLACE, "holiday_name")
        .agg(
            rows.alias("sample_days"),
            raw_mean_rounded("temperature_2m_max", 6).alias("expected_max_temp"),
            raw_mean_rounded("temperature_2m_min", 6).alias("expected_min_temp"),
            percent(F.count_if(rain > 0), rows, 6).alias("pct_rainy"),
            percent(F.count_if(rain > 5), rows, 6).alias("pct_heavy_rain"),
        )
    )


def backfill_request_plan(days: DataFrame, locations: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The longest runs of days from `start` to `end` for which a configured place has no reading.

    A day whose measures are all null is missing too. If a place is configured twice, its smallest
    coordinates count.
    """
    places = (
        locations.select(trim_spaces("city").alias("city"), country("country_code").alias("country_code"), "latitude", "longitude")
        .groupBy(*PLACE)
        .agg(F.min(F.struct("latitude", "longitude")).alias("at"))
        .select(*PLACE, "at.*")
    )
    read = days.where(F.col("date_key").between(start, end) & F.coalesce(*MEASURES).isNotNull()).select(*KEY)
    # The days just outside the window bound the first and last run.
    outside = F.explode(F.array(F.lit(start - dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=1))))
    known = read.unionByName(places.select(outside.alias("date_key"), *PLACE))
    before = F.lag("date_key").over(Window.partitionBy(*PLACE).orderBy("date_key"))
    gaps = known.withColumn("before", before).withColumn("days", F.date_diff("date_key", "before") - 1).where("days > 0")
    return gaps.join(places, PLACE).select(
        *PLACE,
        "latitude",
        "longitude",
        F.date_add("before", 1).alias("start_date"),
        F.date_sub("date_key", 1).alias("end_date"),
        "days",
    )
