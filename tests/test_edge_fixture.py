"""A small hand-built bronze input whose warehouse results were derived by hand.

The rows are made up for the test: two invented cities (Alder in GB, Birch in PH) and a third with no
country, with exact copies, padded and lower-case text, negative and missing rain, an impossible
temperature range, two holidays on one day and a holiday that appears under two flags.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from skyledger.operators import insights, marts
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.schemas import BRONZE_HOLIDAYS, BRONZE_WEATHER

INGESTED = dt.datetime(2024, 2, 1, 6, 0, 0)
LINEAGE = ("weather_api", "20240201_060000", INGESTED)
H_LINEAGE = ("holiday_api", "20240201_060000", INGESTED)


def day(d: int) -> dt.datetime:
    return dt.datetime(2024, 1, d)


WEATHER = [
    (day(1), 8.0, 2.0, 20.0, "Alder", "GB"),
    (day(1), 8.0, 2.0, 20.0, "Alder", "GB"),  # exact copy
    (day(2), 6.0, 1.0, -0.4, " Alder ", " gb"),  # padded, lower case, negative rain
    (day(3), 3.0, 4.0, 5.0, "Alder", "GB"),  # maximum below minimum; 5 mm is not heavy
    (day(6), None, 0.0, None, "Alder", "GB"),  # Saturday, missing readings
    (day(7), 7.0, 1.0, 5.1, "Alder", "GB"),  # Sunday, heavy rain
    (day(1), 30.0, 24.0, 10.0, "Birch", "PH"),  # two holidays on one day
    (day(2), 31.0, 25.0, 0.0, "Birch", "PH"),
    (None, 1.0, 0.0, 0.0, "Alder", "GB"),  # dropped: no day
    (day(4), 1.0, 0.0, 0.0, None, "GB"),  # dropped: no city
    (day(3), 10.0, 5.0, 1.0, "Cedar", None),  # no country: lost in the fact
]

HOLIDAYS = [
    (day(1), None, "New Year", "GB", True, True, "Public"),
    (day(1), None, "New Year", "GB", True, True, "Public"),  # exact copy
    (day(2), "Second Day", "Second Day", "gb", False, False, None),  # regional, default type
    (day(1), "Bagong Taon", "New Year", "PH", True, True, "Public"),
    (day(1), "Founders Day", "Founders Day", "PH", True, True, "Public,Bank"),
    (None, "Lost Day", "Lost Day", "GB", True, True, "Public"),  # dropped: no date
]


def frames(spark, extra_holidays=()):
    weather = spark.createDataFrame([(*r, *LINEAGE) for r in WEATHER], BRONZE_WEATHER)
    holidays = spark.createDataFrame([(*r, *H_LINEAGE) for r in [*HOLIDAYS, *extra_holidays]], BRONZE_HOLIDAYS)
    return weather, holidays


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(*frames(spark))


def test_layer_row_counts(wh):
    counts = {name: df.count() for name, df in wh.relations().items()}
    assert counts["stg_weather"] == 8
    assert counts["stg_holidays"] == 4
    assert counts["silver_weather_holidays"] == 9
    assert counts["dim_date"] == 5
    assert counts["dim_location"] == 3
    assert counts["dim_holiday"] == 5
    assert counts["fact_daily_weather"] == 8


def test_cleaning(wh):
    rows = {(r.date_key.day, r.city): r for r in wh.stg_weather.collect()}
    padded = rows[(2, "Alder")]
    assert padded.country_code == "GB"
    assert padded.precipitation_sum == Decimal("0.00")
    assert rows[(3, "Alder")].is_valid_temp_range is False
    assert rows[(6, "Alder")].is_valid_temp_range is False
    assert rows[(1, "Alder")].is_valid_temp_range is True
    second = [r for r in wh.stg_holidays.collect() if r.holiday_name == "Second Day"][0]
    assert (second.country_code, second.holiday_type, second.is_global) == ("GB", "Public", False)
    new_year_gb = [r for r in wh.stg_holidays.collect() if r.country_code == "GB" and r.holiday_name == "New Year"]
    assert [r.local_name for r in new_year_gb] == ["New Year"]


def test_holiday_ids(wh):
    ids = {(r.country_code, r.holiday_name): r.holiday_id for r in wh.dim_holiday.collect()}
    assert ids == {
        ("ALL", "No Holiday"): 0,
        ("GB", "New Year"): 1,
        ("GB", "Second Day"): 2,
        ("PH", "Founders Day"): 3,
        ("PH", "New Year"): 4,
    }


def test_location_ids_and_zones(wh):
    rows = sorted(wh.dim_location.collect(), key=lambda r: r.location_id)
    assert [(r.location_id, r.city_name, r.country_code) for r in rows] == [
        (1, "Alder", "GB"),
        (2, "Birch", "PH"),
        (3, "Cedar", None),
    ]
    assert [(r.timezone, r.climate_zone) for r in rows] == [
        ("Europe/London", "Temperate Oceanic"),
        ("Asia/Manila", "Tropical Monsoon"),
        ("UTC", "Unknown"),
    ]


def test_fact_ids_are_gap_free_in_date_city_order(wh):
    rows = sorted(wh.fact.collect(), key=lambda r: r.fact_id)
    assert [r.fact_id for r in rows] == list(range(1, 9))
    keys = [(r.date_key, r.city) for r in rows]
    assert keys == sorted(keys)


def test_weekend_flags(wh):
    days = {r.date_key.day: (r.day_of_week, r.is_weekend, r.day_name) for r in wh.dim_date.collect()}
    assert days[6] == (6, True, "Saturday")
    assert days[7] == (7, True, "Sunday")
    assert days[1] == (1, False, "Monday")


EXPECTED_SUMMARY = {
    ("Alder", "Holiday"): (2, 7.0, 1.5, 10.0, Decimal("20.00"), 1, 1, 50.0, 50.0),
    ("Alder", "Regular Day"): (3, 5.0, 1.67, 5.05, Decimal("10.10"), 2, 1, 66.7, 33.3),
    ("Birch", "Holiday"): (2, 30.0, 24.0, 10.0, Decimal("20.00"), 2, 2, 100.0, 100.0),
    ("Birch", "Regular Day"): (1, 31.0, 25.0, 0.0, Decimal("0.00"), 0, 0, 0.0, 0.0),
}


def test_summary_and_rain_marts(wh):
    summary = {(r.city, r.day_type): r for r in marts.mart_weather_summary(wh.fact).collect()}
    rain = {(r.city, r.day_type): r for r in marts.mart_rain_probability(wh.fact).collect()}
    assert set(summary) == set(EXPECTED_SUMMARY) == set(rain)
    for key, (days, tmax, tmin, precip, total, rainy, heavy, pct_rainy, pct_heavy) in EXPECTED_SUMMARY.items():
        s, r = summary[key], rain[key]
        assert (s.num_days, s.avg_max_temp, s.avg_min_temp, s.avg_precipitation, s.total_precipitation) == (
            days, tmax, tmin, precip, total
        )
        assert (r.total_days, r.rainy_days, r.heavy_rain_days, r.pct_rainy, r.pct_heavy_rain) == (
            days, rainy, heavy, pct_rainy, pct_heavy
        )


def test_rain_categories(wh):
    cats = {(r.city, r.holiday_name): r.rain_category for r in marts.mart_extreme_weather_events(wh.fact).collect()}
    assert cats[("Alder", "New Year")] == "Extreme Downpour (>20mm)"
    assert cats[("Alder", "Second Day")] == "Dry"
    assert cats[("Birch", "Founders Day")] == "Heavy Rain (10-20mm)"


def test_city_verdicts(wh):
    effect = {r.city: r for r in insights.holiday_effect(wh.fact).collect()}
    assert effect["Alder"].temp_verdict == "warmer"  # 7.0 against 5.0
    assert effect["Birch"].temp_verdict == "cooler"  # 30.0 against 31.0
    assert effect["Alder"].precip_verdict == "wetter"
    verdict = {r.city: r.verdict for r in insights.rain_verdict(wh.fact).collect()}
    assert verdict == {"Alder": "less rainy", "Birch": "rainier"}


def test_city_without_holidays_gets_null_verdicts(spark):
    # A made-up city in a country with no calendar.
    extra = [(day(d), 10.0 + d, 5.0, 1.0, "Dune", "XK", *LINEAGE) for d in (1, 2, 3)]
    weather, holidays = frames(spark)
    weather = weather.unionByName(spark.createDataFrame(extra, BRONZE_WEATHER))
    wh = Warehouse(weather, holidays)
    effect = {r.city: r for r in insights.holiday_effect(wh.fact).collect()}["Dune"]
    assert (effect.holiday_days, effect.regular_days) == (0, 3)
    assert effect.avg_max_holiday is None and effect.temp_diff is None
    assert effect.temp_verdict is None and effect.precip_verdict is None
    verdicts = {r.city: r for r in insights.rain_verdict(wh.fact).collect()}
    assert verdicts["Dune"].pct_rainy_holiday is None and verdicts["Dune"].verdict is None
    stats = insights.city_holiday_stats(wh.fact)
    assert "Dune" not in {r.city for r in insights.best_worst_holiday(stats).collect()}
    assert "Dune" not in {r.city for r in insights.holiday_months(wh.fact).collect()}
