"""What the history of city days tells about its own readings: doubtful ones, spells, and each place's climate.

All functions take one row per location and day, so a location has as many rows as it has days. Its days are
brought together once, and every step after that works on them where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skyledger.functions.numeric import RAW_DECIMAL, raw_mean, raw_mean_rounded, raw_sum_rounded, round_half_away
from skyledger.operators.history import KEY, MEASURES, PLACE

MAX, MIN, RAIN = MEASURES
#: Monthly means and totals, exact enough that sums of twelve are right to six places.
_MONTHLY = DecimalType(24, 12)


def _month() -> WindowSpec:
    """All days of a location in one calendar month, whatever the year."""
    return Window.partitionBy(*PLACE, F.month("date_key"))


def _those_that_apply(conditions: dict[str, Column]) -> Column:
    """The names of the conditions that hold for a row."""
    return F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in conditions.items()]))


def _unusual(measure: str, deviations: float) -> Column:
    """Whether a reading is too far from the mean of its location and calendar month, in standard deviations."""
    spread = F.stddev_samp(measure).over(_month())
    # Without any spread, the mean may still differ from the readings in the last bit.
    return (spread > 0) & (F.abs(F.col(measure) - F.avg(measure).over(_month())) > deviations * spread)


def suspect_readings(current: DataFrame, deviations: float = 4, unchanged_days: int = 5) -> DataFrame:
    """Readings that can't be right or are unlikely for their place and season, one row for each reason.

    `current` has rain as it was read. 'unchanging' marks runs of at least `unchanged_days` consecutive days with the
    same two temperatures, as a stuck sensor gives. A missing value is never a reason and ends such a run.
    """
    in_order = Window.partitionBy(*PLACE).orderBy("date_key")
    same = F.lag("date_key").over(in_order) == F.date_sub("date_key", 1)
    for measure in (MAX, MIN):
        same &= F.lag(measure).over(in_order) == F.col(measure)
    reasons = {
        "max_below_min": F.col(MAX) < F.col(MIN),
        "negative_rain": F.col(RAIN) < 0,
        "unusual_max": _unusual(MAX, deviations),
        "unusual_min": _unusual(MIN, deviations),
        "unchanging": F.count("*").over(Window.partitionBy(*PLACE, "run")) >= unchanged_days,
    }
    runs = current.withColumn("begins", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("begins").over(in_order))
    return runs.withColumn("reasons", _those_that_apply(reasons)).select(*KEY, F.explode("reasons").alias("reason"), *MEASURES)


def weather_spells(days: DataFrame, degrees: float = 5, temperature_days: int = 3, rain_days: int = 7) -> DataFrame:
    """Longest runs of consecutive hot, cold, dry or wet days of each location, with the holidays in them.

    Hot and cold days are at least `degrees` off the mean maximum temperature of their location and calendar month.
    Hot and cold spells last `temperature_days` at least, dry and wet ones `rain_days`. A missing day ends a spell.
    """
    known = F.col(MAX).cast(RAW_DECIMAL)
    usual = F.try_divide(F.sum(known).over(_month()).cast("double"), F.count(known).over(_month()))
    kinds = {
        "hot": F.col("off") >= degrees,
        "cold": F.col("off") <= -degrees,
        "dry": F.col(RAIN) == 0,
        "wet": F.col(RAIN) > 0,
    }
    place = F.row_number().over(Window.partitionBy(*PLACE, "kind").orderBy("date_key"))
    least = F.when(F.col("kind").isin("hot", "cold"), temperature_days).otherwise(rain_days)
    return (
        days.withColumn("off", round_half_away(F.col(MAX) - usual, 6))
        .select(*KEY, MAX, RAIN, "is_holiday", F.explode(_those_that_apply(kinds)).alias("kind"))
        .withColumn("run", F.date_sub("date_key", place))
        .groupBy(*PLACE, "kind", "run")
        .agg(
            F.min("date_key").alias("start_date"),
            F.max("date_key").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.count_if("is_holiday").cast("int").alias("holiday_days"),
            raw_mean_rounded(MAX, 6).alias("avg_max_temp"),
            raw_sum_rounded(RAIN, 6).alias("total_precipitation"),
        )
        .where(F.col("days") >= least)
        .drop("run")
    )


def location_climate_zones(days: DataFrame) -> DataFrame:
    """The climate zone of each location by its usual temperature and rain in each calendar month.

    A place is arid if its yearly rain is below a limit that rises with its warmth and with the share of rain that
    falls in the warmer half of the year. The others are told apart by their coldest and warmest month. A location
    without readings for each calendar month is 'Unknown'.
    """
    month = F.month("date_key").alias("month")
    length = F.dayofmonth(F.last_day(F.make_date(F.lit(2023), "month", F.lit(1))))
    months = (
        days.groupBy(*PLACE, month)
        .agg(raw_mean((F.col(MAX) + F.col(MIN)) / 2).alias("t"), raw_mean(RAIN).alias("p"))
        # As decimals, sums don't depend on the order of the months.
        .select(*PLACE, "month", F.col("t").cast(_MONTHLY).alias("t"), (F.col("p") * length).cast(_MONTHLY).alias("p"))
    )
    early = F.col("month").between(4, 9)
    totals = months.where("t is not null and p is not null").groupBy(*PLACE).agg(
        F.count("*").alias("months"),
        F.min("t").alias("coldest"),
        F.max("t").alias("warmest"),
        *[F.sum(F.when(half, F.col(c))).alias(f"{c}_{name}") for c in "tp" for name, half in (("early", early), ("late", ~early))],
    )
    mean, rain = (F.col("t_early") + F.col("t_late")).cast("double") / 12, F.col("p_early") + F.col("p_late")
    summer = F.when(F.col("t_early") >= F.col("t_late"), F.col("p_early")).otherwise(F.col("p_late"))
    extra = F.when(10 * summer >= 7 * rain, 280).when(10 * (rain - summer) >= 7 * rain, 0).otherwise(140)
    zone = (
        F.when(rain < 20 * mean + extra, "Arid")
        .when(F.col("coldest") >= 18, "Tropical")
        .when(F.col("warmest") < 10, "Polar")
        .when(F.col("coldest") > 0, "Temperate")
        .otherwise("Cold")
    )
    known = totals.where("months = 12").select(
        *PLACE,
        zone.alias("zone"),
        round_half_away(mean, 6).alias("annual_mean_temp"),
        round_half_away(rain, 6).alias("annual_precipitation"),
    )
    return days.select(*PLACE).distinct().join(known, PLACE, "left").select(
        *PLACE, F.coalesce("zone", F.lit("Unknown")).alias("climate_zone"), "annual_mean_temp", "annual_precipitation"
    )
