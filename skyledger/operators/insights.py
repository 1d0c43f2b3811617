"""Insight reports over the daily fact: per-city dashboard figures and pooled summaries.

City reports group by city name alone, so equal names in two countries merge; their means are unrounded.
Pooled reports treat a row as a holiday when its holiday id is not 0 and round like the marts. Each is one
grouped aggregation (partial, then final), so a city or day type that holds a large share of the rows
only adds work to the map-side partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType

from skyledger.functions.calendar import MONTH_ABBR, is_weekend, month_abbr
from skyledger.functions.numeric import decimal_sum_rounded, exact_mean, mean_rounded, percent, raw_percent
from skyledger.operators.marts import HEAVY_MM, RAINY_MM

TMAX, TMIN, RAIN = "temperature_2m_max", "temperature_2m_min", "precipitation_sum"

# Days per year used to express a day count in years.
DAYS_PER_YEAR = 365.25

# Two rain shares closer than this many percentage points are "about the same".
RAIN_VERDICT_MARGIN = 3.0


def _on(cond: Column, value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.when(cond, value)


# ---------------------------------------------------------------- per-city reports


def city_coverage(dim_location: DataFrame, fact: DataFrame) -> DataFrame:
    """Each (city, country) of the location dimension with the first and last day of its city name."""
    spans = fact.groupBy("city").agg(F.min("date_key").alias("min_date"), F.max("date_key").alias("max_date"))
    places = dim_location.select(F.col("city_name").alias("city"), "country_code").distinct()
    return places.join(spans, "city", "left").select("city", "country_code", "min_date", "max_date")


def holiday_effect(fact: DataFrame) -> DataFrame:
    """Per city: day counts, holiday and regular means, differences and warmer/wetter verdicts."""
    hol = F.col("is_holiday")
    reg = ~hol
    stats = fact.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if(hol).alias("holiday_days"),
        F.count_if(reg).alias("regular_days"),
        exact_mean(_on(hol, TMAX)).alias("avg_max_holiday"),
        exact_mean(_on(reg, TMAX)).alias("avg_max_regular"),
        exact_mean(_on(hol, TMIN)).alias("avg_min_holiday"),
        exact_mean(_on(reg, TMIN)).alias("avg_min_regular"),
        exact_mean(_on(hol, RAIN)).alias("avg_precip_holiday"),
        exact_mean(_on(reg, RAIN)).alias("avg_precip_regular"),
    )
    temp_diff = F.col("avg_max_holiday") - F.col("avg_max_regular")
    precip_diff = F.col("avg_precip_holiday") - F.col("avg_precip_regular")
    return stats.select(
        "city",
        F.col("total_days").cast(LongType()),
        F.col("holiday_days").cast(LongType()),
        F.col("regular_days").cast(LongType()),
        "avg_max_holiday",
        "avg_max_regular",
        "avg_min_holiday",
        "avg_min_regular",
        "avg_precip_holiday",
        "avg_precip_regular",
        temp_diff.alias("temp_diff"),
        precip_diff.alias("precip_diff"),
        F.when(temp_diff > 0, "warmer").when(temp_diff <= 0, "cooler").alias("temp_verdict"),
        F.when(precip_diff > 0, "wetter").when(precip_diff <= 0, "drier").alias("precip_verdict"),
        (F.col("total_days").cast(DoubleType()) / F.lit(DAYS_PER_YEAR)).alias("years"),
    )


def yearly_holiday_effect(fact: DataFrame) -> DataFrame:
    """Per city name and year: holiday and regular-day means of maximum temperature and rain, and the
    holiday-minus-regular differences, to see whether the holiday effect changes from year to year.

    Means are unrounded; a difference is null when either side has no reading that year.
    """
    hol = F.col("is_holiday")
    reg = ~hol
    stats = fact.groupBy("city", "year").agg(
        F.count_if(hol).cast(LongType()).alias("holiday_days"),
        F.count_if(reg).cast(LongType()).alias("regular_days"),
        exact_mean(_on(hol, TMAX)).alias("avg_max_holiday"),
        exact_mean(_on(reg, TMAX)).alias("avg_max_regular"),
        exact_mean(_on(hol, RAIN)).alias("avg_precip_holiday"),
        exact_mean(_on(reg, RAIN)).alias("avg_precip_regular"),
    )
    return stats.withColumns(
        {
            "temp_diff": F.col("avg_max_holiday") - F.col("avg_max_regular"),
            "precip_diff": F.col("avg_precip_holiday") - F.col("avg_precip_regular"),
        }
    )


def rain_verdict(fact: DataFrame, rainy_mm: float = RAINY_MM, heavy_mm: float = HEAVY_MM) -> DataFrame:
    """Per city: rainy and heavy-rain shares on holidays and regular days, and whether holidays are rainier."""
    hol = F.col("is_holiday")
    reg = ~hol
    rain = F.col(RAIN)
    stats = fact.groupBy("city").agg(
        F.count_if(hol).alias("_h"),
        F.count_if(reg).alias("_r"),
        F.count_if(hol & (rain > rainy_mm)).alias("_h_rainy"),
        F.count_if(reg & (rain > rainy_mm)).alias("_r_rainy"),
        F.count_if(hol & (rain > heavy_mm)).alias("_h_heavy"),
        F.count_if(reg & (rain > heavy_mm)).alias("_r_heavy"),
    )
    h_share = raw_percent(F.col("_h_rainy"), F.col("_h"))
    r_share = raw_percent(F.col("_r_rainy"), F.col("_r"))
    verdict = (
        F.when(h_share.isNull() | r_share.isNull(), F.lit(None).cast("string"))
        .when(F.abs(h_share - r_share) < RAIN_VERDICT_MARGIN, "about the same")
        .when(h_share > r_share, "rainier")
        .otherwise("less rainy")
    )
    return stats.select(
        "city",
        h_share.alias("pct_rainy_holiday"),
        r_share.alias("pct_rainy_regular"),
        raw_percent(F.col("_h_heavy"), F.col("_h")).alias("pct_heavy_holiday"),
        raw_percent(F.col("_r_heavy"), F.col("_r")).alias("pct_heavy_regular"),
        verdict.alias("verdict"),
    )


def city_holiday_stats(fact: DataFrame) -> DataFrame:
    """Per city and holiday: occurrences, unrounded means, hottest maximum and coldest minimum."""
    return (
        fact.where(F.col("is_holiday"))
        .groupBy("city", "holiday_name")
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("occurrences"),
            exact_mean(TMAX).alias("avg_max"),
            exact_mean(TMIN).alias("avg_min"),
            exact_mean(RAIN).alias("avg_precip"),
            F.max(TMAX).alias("hottest"),
            F.min(TMIN).alias("coldest"),
        )
    )


def best_worst_holiday(holiday_stats: DataFrame) -> DataFrame:
    """Per city: the holiday with the highest mean maximum and its record, and the lowest and its record.

    Ties go to the smallest holiday name. The choice is a min over structs whose first fields are the
    ranking key, so it is a plain aggregation with no sort of the group.
    """
    rated = holiday_stats.where(F.col("avg_max").isNotNull())
    best = F.min(F.struct((-F.col("avg_max")).alias("k"), "holiday_name", "avg_max", "hottest"))
    worst = F.min(F.struct(F.col("avg_max").alias("k"), "holiday_name", "avg_max", "coldest"))
    return rated.groupBy("city").agg(best.alias("b"), worst.alias("w")).select(
        "city",
        F.col("b.holiday_name").alias("best_holiday"),
        F.col("b.avg_max").alias("best_avg_max"),
        F.col("b.hottest").alias("best_record_high"),
        F.col("w.holiday_name").alias("worst_holiday"),
        F.col("w.avg_max").alias("worst_avg_max"),
        F.col("w.coldest").alias("worst_record_low"),
    )


def city_monthly_profile(fact: DataFrame) -> DataFrame:
    """Per city, month and holiday flag: mean maximum temperature and rain, with labels."""
    return (
        fact.groupBy("city", "month", "is_holiday")
        .agg(exact_mean(TMAX).alias("avg_max"), exact_mean(RAIN).alias("avg_precip"))
        .select(
            "city",
            "month",
            "is_holiday",
            "avg_max",
            "avg_precip",
            F.when(F.col("is_holiday"), "Holiday").otherwise("Regular").alias("type"),
            month_abbr("month").alias("month_name"),
        )
    )


def holiday_months(fact: DataFrame) -> DataFrame:
    """Per city with holidays: its holiday months in calendar order, e.g. 'Jan, May, Dec'.

    The month set per city has at most 12 members, so collecting it is bounded.
    """
    abbr = F.array(*[F.lit(m) for m in MONTH_ABBR])
    months = F.array_sort(F.collect_set(F.col("month").cast(IntegerType())))
    return (
        fact.where(F.col("is_holiday"))
        .groupBy("city")
        .agg(months.alias("_m"))
        .select("city", F.array_join(F.transform("_m", lambda m: F.element_at(abbr, m)), ", ").alias("months"))
    )


def city_yearly_profile(fact: DataFrame) -> DataFrame:
    """Per city and year: unrounded mean temperatures, rain total (0 when no reading) and day count."""
    return fact.groupBy("city", "year").agg(
        exact_mean(TMAX).alias("avg_max"),
        exact_mean(TMIN).alias("avg_min"),
        F.coalesce(F.sum(RAIN), F.lit(0)).cast(DecimalType(38, 2)).alias("total_precip"),
        F.count(F.lit(1)).cast(LongType()).alias("days"),
    )


def hottest_wettest_year(yearly: DataFrame) -> DataFrame:
    """Per city: the year with the highest mean maximum and the year with the most rain (earliest on ties)."""
    hot = F.min(F.when(F.col("avg_max").isNotNull(), F.struct((-F.col("avg_max")).alias("k"), "year", "avg_max")))
    wet = F.min(F.struct((-F.col("total_precip")).alias("k"), "year", "total_precip", "days"))
    return yearly.groupBy("city").agg(hot.alias("h"), wet.alias("w")).select(
        "city",
        F.col("h.year").alias("hottest_year"),
        F.col("h.avg_max").alias("hottest_avg_max"),
        F.col("w.year").alias("wettest_year"),
        F.col("w.total_precip").alias("wettest_total_precip"),
        F.col("w.days").alias("wettest_days"),
    )


# ---------------------------------------------------------------- pooled reports

def _is_holiday() -> Column:
    """Pooled reports: a row is a holiday when it points to a holiday member."""
    return F.col("holiday_id") != 0


def pooled_day_type(holiday: Column | None = None) -> Column:
    """'Holiday' when the row points to a holiday, else 'Regular Day'."""
    cond = _is_holiday() if holiday is None else holiday
    return F.when(cond, "Holiday").otherwise("Regular Day")


def dataset_overview(fact: DataFrame) -> DataFrame:
    """One row: total, holiday and non-holiday days and the date range of the fact."""
    return fact.agg(
        F.count(F.lit(1)).cast(LongType()).alias("total_days"),
        F.count_if(_is_holiday()).cast(LongType()).alias("holiday_days"),
        F.count_if(F.col("holiday_id") == 0).cast(LongType()).alias("non_holiday_days"),
        F.min("date_key").alias("earliest_date"),
        F.max("date_key").alias("latest_date"),
    )


def pooled_day_type_summary(fact: DataFrame) -> DataFrame:
    """Holiday versus regular days over all locations: days, means (2 places) and total rain."""
    return (
        fact.withColumn("day_type", pooled_day_type())
        .groupBy("day_type")
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("num_days"),
            mean_rounded(TMAX, 2).alias("avg_max_temp_c"),
            mean_rounded(TMIN, 2).alias("avg_min_temp_c"),
            mean_rounded(RAIN, 2).alias("avg_precipitation_mm"),
            decimal_sum_rounded(RAIN, 2).alias("total_precipitation_mm"),
        )
    )


def pooled_per_holiday(fact: DataFrame, dim_holiday: DataFrame) -> DataFrame:
    """Weather per holiday name over all countries, warmest first (an id held twice doubles its rows)."""
    names = dim_holiday.select("holiday_id", F.col("holiday_name").alias("_dim_name"))
    return (
        fact.where(_is_holiday())
        .select("holiday_id", TMAX, TMIN, RAIN)
        .join(names, "holiday_id")
        .groupBy(F.col("_dim_name").alias("holiday_name"))
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("occurrences"),
            mean_rounded(TMAX, 1).alias("avg_max_temp"),
            mean_rounded(TMIN, 1).alias("avg_min_temp"),
            mean_rounded(RAIN, 1).alias("avg_precip_mm"),
            F.round(F.max(TMAX), 1).cast(DecimalType(5, 1)).alias("hottest_ever"),
            F.round(F.min(TMIN), 1).cast(DecimalType(5, 1)).alias("coldest_ever"),
        )
        .orderBy(F.col("avg_max_temp").desc_nulls_last())
    )


def seasonal_control(fact: DataFrame) -> DataFrame:
    """Per month that holds a holiday: holiday and regular-day means of maximum temperature and rain."""
    hol = _is_holiday()
    reg = F.col("holiday_id") == 0
    month = F.month("date_key").cast(IntegerType())
    return (
        fact.groupBy(month.alias("month"))
        .agg(
            F.count_if(hol).alias("_holiday_rows"),
            mean_rounded(_on(hol, TMAX), 1).alias("holiday_avg_max_temp"),
            mean_rounded(_on(reg, TMAX), 1).alias("regular_avg_max_temp"),
            mean_rounded(_on(hol, RAIN), 1).alias("holiday_avg_precip"),
            mean_rounded(_on(reg, RAIN), 1).alias("regular_avg_precip"),
        )
        .where(F.col("_holiday_rows") > 0)
        .drop("_holiday_rows")
    )


def pooled_rain_probability(fact: DataFrame, rainy_mm: float = RAINY_MM, heavy_mm: float = HEAVY_MM) -> DataFrame:
    """Chance of rain and heavy rain on holidays versus regular days over all locations."""
    rain = F.col(RAIN)
    return (
        fact.withColumn("day_type", pooled_day_type())
        .groupBy("day_type")
        .agg(
            F.count(F.lit(1)).alias("_t"),
            F.count_if(rain > rainy_mm).alias("_r"),
            F.count_if(rain > heavy_mm).alias("_h"),
        )
        .select(
            "day_type",
            F.col("_t").cast(LongType()).alias("total_days"),
            F.col("_r").cast(LongType()).alias("rainy_days"),
            percent(F.col("_r"), F.col("_t")).alias("pct_rainy"),
            F.col("_h").cast(LongType()).alias("heavy_rain_days"),
            percent(F.col("_h"), F.col("_t")).alias("pct_heavy_rain"),
        )
    )


def pooled_yearly_trend(fact: DataFrame) -> DataFrame:
    """Per calendar year over all locations: means (2 places) and total rain (1 place)."""
    return fact.groupBy(F.year("date_key").cast(IntegerType()).alias("year")).agg(
        mean_rounded(TMAX, 2).alias("avg_max_temp"),
        mean_rounded(TMIN, 2).alias("avg_min_temp"),
        mean_rounded(RAIN, 2).alias("avg_daily_precip"),
        decimal_sum_rounded(RAIN, 1).alias("total_annual_precip"),
    )


def weekend_vs_weekday_holidays(fact: DataFrame) -> DataFrame:
    """Holidays on weekends versus weekdays: counts, mean maximum temperature and rain (1 place)."""
    timing = F.when(is_weekend("date_key"), "Weekend Holiday").otherwise("Weekday Holiday")
    return (
        fact.where(_is_holiday())
        .groupBy(timing.alias("holiday_timing"))
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("count"),
            mean_rounded(TMAX, 1).alias("avg_max_temp"),
            mean_rounded(RAIN, 1).alias("avg_precip_mm"),
        )
    )


# ---------------------------------------------------------------- extreme temperature days

HOT_SHARE = 0.95
COLD_SHARE = 0.05


def extreme_temperature_days(
    fact: DataFrame, hot: float = HOT_SHARE, cold: float = COLD_SHARE, by: Sequence[str] = ()
) -> DataFrame:
    """How many of the hottest and coldest days are holidays versus regular days.

    A row's percent rank is (rows with a smaller maximum) / (N - 1), with missing maxima after all values
    (so they rank as hottest), over all rows or, with `by` (for example ["city"]), within each group.
    Instead of sorting all rows in one partition, rows are counted per distinct maximum; DECIMAL(5,2)
    has fewer than 200,000 values, so the running count runs over that histogram, per group when `by`
    is given, whatever the size of the fact.
    """
    keys = list(by)
    per_value = (
        fact.withColumn("day_type", pooled_day_type())
        .groupBy(*keys, TMAX, "day_type")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    value_counts = per_value.groupBy(*keys, TMAX).agg(F.sum("_n").alias("_v"))
    ordered = F.col(TMAX).asc_nulls_last()
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(1))
    ranks = value_counts.select(
        *keys,
        TMAX,
        F.coalesce(
            F.sum("_v").over(group.orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_v").over(group).alias("_total"),
    )
    pr = F.when(F.col("_total") <= 1, F.lit(0.0)).otherwise(
        F.col("_before").cast(DoubleType()) / (F.col("_total") - 1).cast(DoubleType())
    )
    pv, rk = per_value.alias("pv"), ranks.alias("rk")
    cond = F.col(f"pv.{TMAX}").eqNullSafe(F.col(f"rk.{TMAX}"))
    for k in keys:
        cond = cond & F.col(f"pv.{k}").eqNullSafe(F.col(f"rk.{k}"))
    ranked = pv.join(rk, cond).select(*[F.col(f"pv.{k}").alias(k) for k in keys], "day_type", "_n", pr.alias("_pr"))
    return ranked.groupBy(*keys, "day_type").agg(
        F.sum(F.when(F.col("_pr") >= hot, F.col("_n")).otherwise(0)).cast(LongType()).alias("top_5pct_hot_days"),
        F.sum(F.when(F.col("_pr") <= cold, F.col("_n")).otherwise(0)).cast(LongType()).alias("bottom_5pct_cold_days"),
        F.sum("_n").cast(LongType()).alias("total_days"),
    )


# Rank accuracy of the approximate percentiles: a rank is off by at most about 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 20_000


def approx_extreme_temperature_days(
    fact: DataFrame, hot: float = HOT_SHARE, cold: float = COLD_SHARE, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """The extreme-temperature count from approximate percentiles, for facts too large to rank exactly.

    One pass counts the rows N and the non-null maxima M; a second finds the approximate maxima at which
    the percent rank reaches the hot and cold shares (only two numbers come back to the driver); a third
    counts rows per day type against them. Percent ranks are off by at most about 1 / accuracy.
    Missing maxima rank after every value, at M / (N - 1).
    """
    stats = fact.agg(F.count(F.lit(1)).alias("n"), F.count(TMAX).alias("m")).first()
    n, m = int(stats["n"]), int(stats["m"])
    tmax = F.col(TMAX).cast(DoubleType())
    if n <= 1:
        hot_cond, cold_cond = F.lit(False), F.lit(True)
    else:
        need_hot, need_cold = hot * (n - 1), cold * (n - 1)
        null_rank = m / (n - 1)
        hot_value = cold_value = None
        if m > 0:
            fractions = [min(need_hot / m, 1.0), min(need_cold / m, 1.0)]
            row = fact.agg(F.percentile_approx(tmax, fractions, accuracy).alias("q")).first()
            hot_value, cold_value = row["q"] if row["q"] else (None, None)
        # The percentile is the smallest maximum whose cumulative count reaches the share, so rows equal
        # to it still rank below the hot share and rows above it rank at or above it.
        hot_value_cond = tmax > F.lit(hot_value) if hot_value is not None and need_hot <= m else F.lit(False)
        cold_value_cond = tmax <= F.lit(cold_value) if cold_value is not None else F.lit(False)
        hot_cond = F.when(tmax.isNull(), F.lit(null_rank >= hot)).otherwise(hot_value_cond)
        cold_cond = F.when(tmax.isNull(), F.lit(null_rank <= cold)).otherwise(cold_value_cond)
    return (
        fact.withColumn("day_type", pooled_day_type())
        .groupBy("day_type")
        .agg(
            F.count_if(hot_cond).cast(LongType()).alias("top_5pct_hot_days"),
            F.count_if(cold_cond).cast(LongType()).alias("bottom_5pct_cold_days"),
            F.count(F.lit(1)).cast(LongType()).alias("total_days"),
        )
    )


# ---------------------------------------------------------------- expected-result SQL over the gold CTEs

_ABBR_SQL = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
_POOLED_DAY_TYPE_SQL = "CASE WHEN holiday_id != 0 THEN 'Holiday' ELSE 'Regular Day' END"

# First and last day per city name, for every location.
CITY_COVERAGE_SQL = """
SELECT l.city_name AS city, l.country_code, s.min_date, s.max_date
FROM (SELECT DISTINCT city_name, country_code FROM dim_location) l
LEFT JOIN (SELECT city, min(date_key) AS min_date, max(date_key) AS max_date FROM fact GROUP BY city) s
  ON l.city_name = s.city
"""

# Holiday effect per city.
HOLIDAY_EFFECT_SQL = """
SELECT city, total_days, holiday_days, regular_days,
  avg_max_holiday, avg_max_regular, avg_min_holiday, avg_min_regular, avg_precip_holiday, avg_precip_regular,
  avg_max_holiday - avg_max_regular AS temp_diff,
  avg_precip_holiday - avg_precip_regular AS precip_diff,
  CASE WHEN avg_max_holiday - avg_max_regular > 0 THEN 'warmer'
       WHEN avg_max_holiday - avg_max_regular <= 0 THEN 'cooler' END AS temp_verdict,
  CASE WHEN avg_precip_holiday - avg_precip_regular > 0 THEN 'wetter'
       WHEN avg_precip_holiday - avg_precip_regular <= 0 THEN 'drier' END AS precip_verdict,
  total_days / 365.25 AS years
FROM (
  SELECT city, CAST(count(*) AS BIGINT) AS total_days,
    CAST(count(*) FILTER (WHERE is_holiday) AS BIGINT) AS holiday_days,
    CAST(count(*) FILTER (WHERE NOT is_holiday) AS BIGINT) AS regular_days,
    avg(temperature_2m_max) FILTER (WHERE is_holiday) AS avg_max_holiday,
    avg(temperature_2m_max) FILTER (WHERE NOT is_holiday) AS avg_max_regular,
    avg(temperature_2m_min) FILTER (WHERE is_holiday) AS avg_min_holiday,
    avg(temperature_2m_min) FILTER (WHERE NOT is_holiday) AS avg_min_regular,
    avg(precipitation_sum) FILTER (WHERE is_holiday) AS avg_precip_holiday,
    avg(precipitation_sum) FILTER (WHERE NOT is_holiday) AS avg_precip_regular
  FROM fact GROUP BY city
) s
"""

# Rain shares and verdict per city.
RAIN_VERDICT_SQL = """
SELECT city, h_rainy AS pct_rainy_holiday, r_rainy AS pct_rainy_regular,
  h_heavy AS pct_heavy_holiday, r_heavy AS pct_heavy_regular,
  CASE WHEN h_rainy IS NULL OR r_rainy IS NULL THEN NULL
       WHEN abs(h_rainy - r_rainy) < 3 THEN 'about the same'
       WHEN h_rainy > r_rainy THEN 'rainier' ELSE 'less rainy' END AS verdict
FROM (
  SELECT city,
    100.0 * CAST(count(*) FILTER (WHERE is_holiday AND precipitation_sum > 0) AS DOUBLE)
      / CAST(NULLIF(count(*) FILTER (WHERE is_holiday), 0) AS DOUBLE) AS h_rainy,
    100.0 * CAST(count(*) FILTER (WHERE NOT is_holiday AND precipitation_sum > 0) AS DOUBLE)
      / CAST(NULLIF(count(*) FILTER (WHERE NOT is_holiday), 0) AS DOUBLE) AS r_rainy,
    100.0 * CAST(count(*) FILTER (WHERE is_holiday AND precipitation_sum > 5) AS DOUBLE)
      / CAST(NULLIF(count(*) FILTER (WHERE is_holiday), 0) AS DOUBLE) AS h_heavy,
    100.0 * CAST(count(*) FILTER (WHERE NOT is_holiday AND precipitation_sum > 5) AS DOUBLE)
      / CAST(NULLIF(count(*) FILTER (WHERE NOT is_holiday), 0) AS DOUBLE) AS r_heavy
  FROM fact GROUP BY city
) s
"""

# Unrounded per-city, per-holiday statistics.
CITY_HOLIDAY_STATS_SQL = """
SELECT city, holiday_name, CAST(count(*) AS BIGINT) AS occurrences,
  avg(temperature_2m_max) AS avg_max, avg(temperature_2m_min) AS avg_min, avg(precipitation_sum) AS avg_precip,
  max(temperature_2m_max) AS hottest, min(temperature_2m_min) AS coldest
FROM fact WHERE is_holiday GROUP BY city, holiday_name
"""

# Best and worst holiday per city.
BEST_WORST_HOLIDAY_SQL = f"""
WITH stats AS ({CITY_HOLIDAY_STATS_SQL}),
best AS (
  SELECT * FROM stats WHERE avg_max IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY avg_max DESC, holiday_name) = 1
),
worst AS (
  SELECT * FROM stats WHERE avg_max IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY avg_max ASC, holiday_name) = 1
)
SELECT b.city, b.holiday_name AS best_holiday, b.avg_max AS best_avg_max, b.hottest AS best_record_high,
  w.holiday_name AS worst_holiday, w.avg_max AS worst_avg_max, w.coldest AS worst_record_low
FROM best b JOIN worst w ON b.city = w.city
"""

# Monthly profile per city and holiday flag.
CITY_MONTHLY_PROFILE_SQL = f"""
SELECT city, month, is_holiday, avg(temperature_2m_max) AS avg_max, avg(precipitation_sum) AS avg_precip,
  CASE WHEN is_holiday THEN 'Holiday' ELSE 'Regular' END AS type, {_ABBR_SQL}[month] AS month_name
FROM fact GROUP BY city, month, is_holiday
"""

# Holiday months per city as one list.
HOLIDAY_MONTHS_SQL = f"""
SELECT city, string_agg({_ABBR_SQL}[month], ', ' ORDER BY month) AS months
FROM (SELECT DISTINCT city, month FROM fact WHERE is_holiday) m
GROUP BY city
"""

# Unrounded yearly profile per city.
CITY_YEARLY_PROFILE_SQL = """
SELECT city, year, avg(temperature_2m_max) AS avg_max, avg(temperature_2m_min) AS avg_min,
  CAST(COALESCE(sum(precipitation_sum), 0) AS DECIMAL(38,2)) AS total_precip, CAST(count(*) AS BIGINT) AS days
FROM fact GROUP BY city, year
"""

# Hottest and wettest year per city.
HOTTEST_WETTEST_YEAR_SQL = f"""
WITH yearly AS ({CITY_YEARLY_PROFILE_SQL}),
hot AS (
  SELECT city, year, avg_max FROM yearly WHERE avg_max IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY avg_max DESC, year) = 1
),
wet AS (
  SELECT city, year, total_precip, days FROM yearly
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY total_precip DESC, year) = 1
)
SELECT c.city, hot.year AS hottest_year, hot.avg_max AS hottest_avg_max,
  wet.year AS wettest_year, wet.total_precip AS wettest_total_precip, wet.days AS wettest_days
FROM (SELECT DISTINCT city FROM yearly) c
LEFT JOIN hot ON c.city = hot.city LEFT JOIN wet ON c.city = wet.city
"""

# One-row overview of the fact.
DATASET_OVERVIEW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_days, CAST(count(*) FILTER (WHERE holiday_id != 0) AS BIGINT) AS holiday_days,
  CAST(count(*) FILTER (WHERE holiday_id = 0) AS BIGINT) AS non_holiday_days,
  min(date_key) AS earliest_date, max(date_key) AS latest_date
FROM fact
"""

# Pooled holiday versus regular days.
POOLED_DAY_TYPE_SUMMARY_SQL = f"""
SELECT {_POOLED_DAY_TYPE_SQL} AS day_type, CAST(count(*) AS BIGINT) AS num_days,
  round(avg(temperature_2m_max), 2) + 0.0 AS avg_max_temp_c,
  round(avg(temperature_2m_min), 2) + 0.0 AS avg_min_temp_c,
  round(avg(precipitation_sum), 2) + 0.0 AS avg_precipitation_mm,
  CAST(round(sum(precipitation_sum), 2) AS DECIMAL(38,2)) AS total_precipitation_mm
FROM fact GROUP BY 1
"""

# Weather per holiday name over all countries.
POOLED_PER_HOLIDAY_SQL = """
SELECT h.holiday_name, CAST(count(*) AS BIGINT) AS occurrences,
  round(avg(f.temperature_2m_max), 1) + 0.0 AS avg_max_temp,
  round(avg(f.temperature_2m_min), 1) + 0.0 AS avg_min_temp,
  round(avg(f.precipitation_sum), 1) + 0.0 AS avg_precip_mm,
  CAST(round(max(f.temperature_2m_max), 1) AS DECIMAL(5,1)) AS hottest_ever,
  CAST(round(min(f.temperature_2m_min), 1) AS DECIMAL(5,1)) AS coldest_ever
FROM fact f JOIN dim_holiday h ON f.holiday_id = h.holiday_id
WHERE f.holiday_id != 0
GROUP BY h.holiday_name
ORDER BY avg_max_temp DESC NULLS LAST
"""

# Holiday and regular means per month that holds a holiday.
SEASONAL_CONTROL_SQL = """
SELECT CAST(month(date_key) AS INTEGER) AS month,
  round(avg(temperature_2m_max) FILTER (WHERE holiday_id != 0), 1) + 0.0 AS holiday_avg_max_temp,
  round(avg(temperature_2m_max) FILTER (WHERE holiday_id = 0), 1) + 0.0 AS regular_avg_max_temp,
  round(avg(precipitation_sum) FILTER (WHERE holiday_id != 0), 1) + 0.0 AS holiday_avg_precip,
  round(avg(precipitation_sum) FILTER (WHERE holiday_id = 0), 1) + 0.0 AS regular_avg_precip
FROM fact
WHERE month(date_key) IN (SELECT month(date_key) FROM fact WHERE holiday_id != 0)
GROUP BY 1
"""

# Pooled chance of rain.
POOLED_RAIN_PROBABILITY_SQL = f"""
SELECT {_POOLED_DAY_TYPE_SQL} AS day_type, CAST(count(*) AS BIGINT) AS total_days,
  CAST(count(*) FILTER (WHERE precipitation_sum > 0) AS BIGINT) AS rainy_days,
  round(100.0 * count(*) FILTER (WHERE precipitation_sum > 0) / count(*), 1) + 0.0 AS pct_rainy,
  CAST(count(*) FILTER (WHERE precipitation_sum > 5) AS BIGINT) AS heavy_rain_days,
  round(100.0 * count(*) FILTER (WHERE precipitation_sum > 5) / count(*), 1) + 0.0 AS pct_heavy_rain
FROM fact GROUP BY 1
"""

# Pooled yearly trend.
POOLED_YEARLY_TREND_SQL = """
SELECT CAST(year(date_key) AS INTEGER) AS year,
  round(avg(temperature_2m_max), 2) + 0.0 AS avg_max_temp,
  round(avg(temperature_2m_min), 2) + 0.0 AS avg_min_temp,
  round(avg(precipitation_sum), 2) + 0.0 AS avg_daily_precip,
  CAST(round(sum(precipitation_sum), 1) AS DECIMAL(38,1)) AS total_annual_precip
FROM fact GROUP BY 1
"""

# Weekend versus weekday holidays.
WEEKEND_VS_WEEKDAY_HOLIDAYS_SQL = """
SELECT CASE WHEN isodow(date_key) IN (6, 7) THEN 'Weekend Holiday' ELSE 'Weekday Holiday' END AS holiday_timing,
  CAST(count(*) AS BIGINT) AS count,
  round(avg(temperature_2m_max), 1) + 0.0 AS avg_max_temp,
  round(avg(precipitation_sum), 1) + 0.0 AS avg_precip_mm
FROM fact WHERE holiday_id != 0 GROUP BY 1
"""

# Holidays among the pooled hottest and coldest 5% of days.
EXTREME_TEMPERATURE_DAYS_SQL = f"""
SELECT day_type, CAST(count(*) FILTER (WHERE pr >= 0.95) AS BIGINT) AS top_5pct_hot_days,
  CAST(count(*) FILTER (WHERE pr <= 0.05) AS BIGINT) AS bottom_5pct_cold_days, CAST(count(*) AS BIGINT) AS total_days
FROM (
  SELECT {_POOLED_DAY_TYPE_SQL} AS day_type,
    percent_rank() OVER (ORDER BY temperature_2m_max ASC NULLS LAST) AS pr
  FROM fact
) r
GROUP BY day_type
"""

# Holiday effect per city and year.
YEARLY_HOLIDAY_EFFECT_SQL = """
SELECT city, year, holiday_days, regular_days, avg_max_holiday, avg_max_regular, avg_precip_holiday,
  avg_precip_regular, avg_max_holiday - avg_max_regular AS temp_diff,
  avg_precip_holiday - avg_precip_regular AS precip_diff
FROM (
  SELECT city, year, CAST(count(*) FILTER (WHERE is_holiday) AS BIGINT) AS holiday_days,
    CAST(count(*) FILTER (WHERE NOT is_holiday) AS BIGINT) AS regular_days,
    avg(temperature_2m_max) FILTER (WHERE is_holiday) AS avg_max_holiday,
    avg(temperature_2m_max) FILTER (WHERE NOT is_holiday) AS avg_max_regular,
    avg(precipitation_sum) FILTER (WHERE is_holiday) AS avg_precip_holiday,
    avg(precipitation_sum) FILTER (WHERE NOT is_holiday) AS avg_precip_regular
  FROM fact GROUP BY city, year
) s
"""
