"""The history of city days and its analyses, against plain loops over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from skyledger.operators import history
from skyledger.operators.declared_tests import DataTest, run_declared_tests
from skyledger.plans import jobs
from skyledger.sources.bronze import read_table
from skyledger.sources.ingest import request_window
from skyledger.sources.schemas import TABLE_SCHEMAS
from skyledger.sources.table_store import TableStore

DAY = dt.timedelta(days=1)
HOLIDAYS = [
    (dt.date(2023, 12, 25), "AA", "Christmas"), (dt.date(2024, 1, 1), "AA", "New Year"), (dt.date(2024, 2, 29), "AA", "Leap"),
    (dt.date(2024, 5, 2), "AA", "Spring"), (dt.date(2024, 5, 3), "AA", "May"), (dt.date(2024, 5, 3), "AA", "Flag"),
    (dt.date(2025, 1, 2), "AA", "Second"), (dt.date(2028, 2, 29), "AA", "Leap"), (dt.date(2025, 3, 1), "BB", "March"),
]


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame(HOLIDAYS, "date_key date, country_code string, holiday_name string")


@pytest.fixture(scope="module")
def days(spark, calendar):
    rng = random.Random(3)

    def value(low, high):
        return None if rng.random() < 0.1 else round(rng.uniform(low, high), 1)

    rows = [
        (dt.date(2023, 3, 1) + n * DAY, city, country, dt.datetime(2025, 2, 1), None, value(5, 30), value(-9, 5), value(-3, 9))
        for city, country in (("X", "AA"), ("Y", "AA"), ("X", "BB"))
        for n in range(700)
        if rng.random() < 0.9
    ]
    types = "date_key date, city string, country_code string, loaded_at timestamp_ntz, response_id long, "
    current = spark.createDataFrame(rows, types + ", ".join(f"{m} double" for m in history.MEASURES))
    return history.city_days(current, calendar).cache()


@pytest.fixture(scope="module")
def places(days):
    found = {}
    for r in days.collect():
        found.setdefault((r.city, r.country_code), []).append(r)
    return found


def mean(values):
    values = [v for v in values if v is not None]
    return statistics.fmean(values) if values else None


def test_latest_reading_counts_as_a_whole(spark):
    at, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(at, " a ", "xx", 1.0, later, 1), (at, "a", "XX", None, later, 2), (at, "a", "XX", 9.0, at, 3), (None, "a", "XX", 1.0, later, 9), (at, "a", None, 1.0, later, 9)]
    df = spark.createDataFrame(rows, "time timestamp_ntz, city string, country_code string, temperature_2m_max double, seen timestamp_ntz, id long")
    df = df.withColumns({"temperature_2m_min": F.lit(0.0), "precipitation_sum": F.lit(-1.0)})
    (row,) = history.latest(history.readings(df, "seen", F.col("id"))).collect()
    assert (row.city, row.country_code, row.temperature_2m_max, row.response_id) == ("a", "XX", None, 2)


def test_second_refresh_changes_nothing(spark, tmp_path):
    first = jobs.refresh_city_days(spark, data_dir("odd"), str(tmp_path))
    second = jobs.refresh_city_days(spark, data_dir("odd"), str(tmp_path))
    assert first.count() == second.count() == second.select(*history.KEY).distinct().count()
    assert first.exceptAll(second).isEmpty()


def test_refresh_keeps_holidays_of_earlier_landings(spark, tmp_path):
    # The second refresh finds no calendar at all, as if the earlier landings had been cleared.
    later = str(tmp_path / "later")
    for name, schema in TABLE_SCHEMAS.items():
        rows = read_table(spark, data_dir("odd"), name)
        rows = rows.limit(0) if name.startswith("holiday") else rows
        rows.to(schema).write.parquet(f"{later}/{name}.parquet")
    target = str(tmp_path / "history")
    first = jobs.refresh_city_days(spark, data_dir("odd"), target)
    second = jobs.refresh_city_days(spark, later, target)
    assert first.where("is_holiday").count() > 0
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_anomalies(days, places):
    found = {(r.city, r.country_code, r.year): r for r in history.seasonal_year_anomalies(days).collect()}
    assert len(found) == 9
    for (*place, year), got in found.items():
        rows = places[tuple(place)]
        usual = {m: (mean(r[3] for r in rows if r.date_key.month == m), mean(r[5] for r in rows if r.date_key.month == m)) for m in range(1, 13)}
        own = [r for r in rows if r.date_key.year == year]
        assert got.days == len(own)
        assert got.max_temp_anomaly == pytest.approx(mean(r[3] - usual[r.date_key.month][0] for r in own if r[3] is not None), abs=2e-6)
        wet = [r for r in own if r[5] is not None]
        assert got.precipitation_ratio == pytest.approx(sum(r[5] for r in wet) / sum(usual[r.date_key.month][1] for r in wet), abs=2e-6)


def test_long_weekends(days, calendar, places):
    off = {d for d, c, _ in HOLIDAYS if c == "AA"}
    runs = {(r.start_date, r.end_date, r.days, tuple(r.holiday_names)) for r in history.long_weekends(calendar).where("country_code = 'AA'").collect()}
    want, day = set(), dt.date(2023, 1, 1)
    while day < dt.date(2029, 1, 1):
        end = day
        while end in off or end.weekday() >= 5:
            end += DAY
        names = {n for d, c, n in HOLIDAYS if c == "AA" and day <= d < end}
        if (end - day).days >= 3 and names:
            want.add((day, end - DAY, (end - day).days, tuple(sorted(names))))
        day = max(end, day + DAY)
    assert runs == want and (dt.date(2024, 5, 2), dt.date(2024, 5, 5), 4, ("Flag", "May", "Spring")) in runs
    for r in history.long_weekend_weather(days, calendar).collect():
        own = [x for x in places[r.city, r.country_code] if r.start_date <= x.date_key <= r.end_date]
        assert (r.observed_days, r.dry_days) == (len(own), sum(x[5] == 0 for x in own))
        assert r.avg_max_temp == pytest.approx(mean(x[3] for x in own), abs=2e-6)


def test_matched_effect(days, places):
    found = {(r.city, r.country_code, r.measure): r for r in history.matched_holiday_effect(days).collect()}
    for place, rows in places.items():
        for at, measure in enumerate(history.MEASURES, 3):
            differences = []
            for h in rows:
                near = mean(r[at] for r in rows if not r.is_holiday and abs((r.date_key - h.date_key).days) <= 15)
                if h.is_holiday and h[at] is not None and near is not None:
                    differences.append(h[at] - near)
            got = found.pop((*place, measure), None)
            assert (got.holidays if got else 0) == len(differences)
            if len(differences) > 1:
                assert got.mean_difference == pytest.approx(mean(differences), abs=2e-6)
                assert got.std_error == pytest.approx(statistics.stdev(differences) / len(differences) ** 0.5, abs=2e-6)
            elif got:
                assert got.std_error is None and got.t_value is None
    assert not found


def test_outlook_spans_new_year_and_leap_days(days, calendar, places):
    as_of = dt.date(2024, 12, 30)
    found = {(r.date_key, r.city, r.holiday_name): r for r in history.holiday_outlook(days, calendar, as_of).where("country_code = 'AA'").collect()}
    assert {k[0] for k in found} == {dt.date(2025, 1, 2), dt.date(2028, 2, 29)}
    for (day, city, _), got in found.items():
        dates = [dt.date(y, day.month, day.day if y % 4 == 0 else min(day.day, 28) if day.month == 2 else day.day) for y in range(2022, 2027)]
        own = [r for r in places[city, "AA"] if r.date_key <= as_of and any(abs((r.date_key - d).days) <= 7 for d in dates)]
        assert got.sample_days == len(own)
        assert got.pct_rainy == pytest.approx(100 * sum((r[5] or 0) > 0 for r in own) / len(own), abs=2e-6)


def test_backfill_covers_exactly_the_missing_days(spark, days, places):
    at = [(" X", "aa", 2.0, 1.0), ("X", "AA", 1.0, 5.0), ("new", "CC", 0.0, 0.0)]
    start, end = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    locations = spark.createDataFrame(at, "city string, country_code string, latitude double, longitude double")
    plan = history.backfill_request_plan(days, locations, start, end).collect()
    (new,) = [r for r in plan if r.city == "new"]
    assert (new.start_date, new.end_date, new.days) == (start, end, 366)
    known = {r.date_key for r in places["X", "AA"] if any(v is not None for v in r[3:6])}
    missing = [start + n * DAY for n in range(366) if start + n * DAY not in known]
    own = sorted(r for r in plan if r.city == "X")
    assert [r.start_date + n * DAY for r in own for n in range(r.days)] == missing
    assert all(r.latitude == 1.0 for r in own) and all(a.end_date + DAY < b.start_date for a, b in zip(own, own[1:]))
    assert request_window(dt.date(2024, 3, 7)) == (dt.date(2019, 2, 28), dt.date(2024, 2, 29))


def test_declared_tests(spark):
    tables = {
        "child": spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (None, -1, "b"), (3, None, "A")], "k int, v int, w string"),
        "parent": spark.createDataFrame([("a",), (None,)], "name string"),
    }
    tests = [
        DataTest("child", ("k", "v"), "not_null"), DataTest("child", ("k", "w"), "unique"), DataTest("child", ("v",), "not_negative"),
        DataTest("child", ("k", "v"), "ordered"), DataTest("child", ("w",), "relationships", ("parent", ("name",))),
    ]
    found = {r.test: (r.column_names, r.failures, r.passed) for r in run_declared_tests(tests, tables.__getitem__).collect()}
    assert found == {
        "not_null": ("k,v", 2, False), "unique": ("k,w", 1, False), "not_negative": ("v", 1, False),
        "ordered": ("k,v", 2, False), "relationships": ("w", 2, False),
    }
    for bad in (DataTest("child", ("x",), "unique"), DataTest("child", ("k",), "odd"), DataTest("child", ("k",), "relationships")):
        with pytest.raises(ValueError):
            run_declared_tests([bad], tables.__getitem__)


def test_full_run_reports_failures_and_keeps_every_table(spark, tmp_path):
    mart = jobs.full_elt_run(spark, data_dir("sf0.001"), target=str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert mart.count() and store.read("quality_report").count() == 27
    requests = read_table(spark, data_dir("sf0.001"), "weather_landing").select("request_id").distinct()
    assert requests.exceptAll(store.read("request_outcomes").select("request_id")).isEmpty()
    assert store.read("weather").select("_batch_id").distinct().collect() == [("20260215_060000",)]
