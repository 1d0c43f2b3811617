"""Reports over five weather rows and three holidays made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from skyledger.plans import jobs
from skyledger.sources.schemas import BRONZE_HOLIDAYS, BRONZE_WEATHER

AT = dt.datetime(2026, 1, 10)
LINEAGE = ("made_up", "20260110_000000", AT)
WEATHER = [
    ("2024-01-01", 11.0, 3.0, None, "York", "GB"),
    ("2025-01-01", 10.0, 2.0, 4.0, "York", "GB"),
    ("2025-01-02", 20.0, 4.0, 0.0, "York", "GB"),
    ("2025-01-04", 15.0, 1.0, 12.0, "York", "GB"),  # a Saturday
    ("2025-06-01", 30.0, 20.0, 0.0, "Cebu", "PH"),
]
HOLIDAYS = [("2024-01-01", "New Year"), ("2025-01-01", "New Year"), ("2025-01-04", "Feast")]

RESULTS = {
    "raw_summary": {
        ("York", "Holiday", 3, 12.0, 2.0, 8.0, 16.0),
        ("York", "Regular Day", 1, 20.0, 4.0, 0.0, 0.0),
        ("Cebu", "Regular Day", 1, 30.0, 20.0, 0.0, 0.0),
    },
    "raw_per_holiday": {("York", "New Year", 2, 10.5, 2.5, 4.0, 11.0, 2.0), ("York", "Feast", 1, 15.0, 1.0, 12.0, 15.0, 1.0)},
    "raw_yearly": {
        ("York", 2024, 11.0, 3.0, None, 1),
        ("York", 2025, 15.0, 2.33, 16.0, 3),
        ("Cebu", 2025, 30.0, 20.0, 0.0, 1),
    },
    "raw_monthly": {(1, "York", "Holiday", 12.0, 8.0), (1, "York", "Regular Day", 20.0, 0.0), (6, "Cebu", "Regular Day", 30.0, 0.0)},
    "pooled_day_type_summary": {
        ("Holiday", 3, 12.0, 2.0, 8.0, Decimal(16)),
        ("Regular Day", 2, 25.0, 12.0, 0.0, Decimal(0)),
    },
    "pooled_per_holiday": {
        ("New Year", 2, 10.5, 2.5, 4.0, Decimal(11), Decimal(2)),
        ("Feast", 1, 15.0, 1.0, 12.0, Decimal(15), Decimal(1)),
    },
    "weekend_vs_weekday_holidays": {("Weekend Holiday", 1, 15.0, 12.0), ("Weekday Holiday", 2, 10.5, 4.0)},
    "seasonal_control": {(1, 12.0, 20.0, 8.0, 0.0)},
    "pivot_temp_by_day_type": {("York", 12.0, 20.0), ("Cebu", None, 30.0)},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("by-hand"))
    weather = [(dt.datetime.fromisoformat(day), *rest, *LINEAGE) for day, *rest in WEATHER]
    holidays = [(dt.datetime.fromisoformat(day), name, name, "GB", True, True, "Public", *LINEAGE) for day, name in HOLIDAYS]
    spark.createDataFrame(weather, BRONZE_WEATHER).write.parquet(f"{root}/weather_obs.parquet")
    spark.createDataFrame(holidays, BRONZE_HOLIDAYS).write.parquet(f"{root}/holiday_obs.parquet")
    return root


@pytest.mark.parametrize("name", sorted(RESULTS))
def test_report(spark, folder, name):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert len(rows) == len(RESULTS[name]) and set(rows) == RESULTS[name]


def test_maps_of_cities(spark, folder):
    yearly = {r.year: r.max_temp_by_city for r in jobs.pivot_yearly_temp_by_city(spark, folder).collect()}
    assert yearly == {"2024": {"York": 11.0}, "2025": {"York": 15.0, "Cebu": 30.0}}
    monthly = [tuple(r) for r in jobs.pivot_monthly_by_city_day_type(spark, folder).collect()]
    assert monthly == [("01-Jan", {"York": 12.0}, {"York": 20.0}), ("06-Jun", {}, {"Cebu": 30.0})]


def test_top_holidays(spark, folder):
    wettest = [(r["rank"], r.holiday_name, r.date_key.year, r.precipitation_sum) for r in jobs.wettest_holidays(spark, folder).collect()]
    assert sorted(wettest) == [(1, "Feast", 2025, 12), (2, "New Year", 2025, 4), (3, "New Year", 2024, None)]
    assert jobs.hottest_dry_holidays(spark, folder).count() == 0  # a missing reading is not dry
    ranking = [(r.position, r.holiday_name) for r in jobs.holiday_ranking(spark, folder).collect()]
    assert ranking == [(1, "Feast"), (2, "New Year")]
