"""Fetching lands one row per try, from live feeds with an injected transport (no network is used) and from records."""

from __future__ import annotations

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle

from skyledger.plans import jobs
from skyledger.sources import fetch, ingest, landing
from skyledger.sources.schemas import HOLIDAY_LANDING, LOCATIONS, WEATHER_LANDING
from skyledger.sources.table_store import TableStore

T = dt.datetime(2026, 1, 20, 6)


class MadeUpServices:
    """Made-up responses: Birch fails twice then succeeds, Cedar always times out, XK has no calendar."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url, params, timeout):
        if not params:
            country, year = url.split("/")[-1], int(url.split("/")[-2])
            holiday = {"date": f"{year}-01-01", "localName": "NY", "name": "New Year", "countryCode": country,
                       "fixed": True, "global": True, "types": ["Public"]}
            return (404, "") if country == "XK" else (200, json.dumps([holiday]))
        city = {51.0: "Alder", 14.0: "Birch", 40.0: "Cedar"}[params["latitude"]]
        self.calls[city] = self.calls.get(city, 0) + 1
        if city == "Cedar":
            raise TimeoutError("made-up timeout")
        if city == "Birch" and self.calls[city] < 3:
            return 503, '{"error": true}'
        arrays = {name: [1.0] for name in params["daily"].split(",")}
        return 200, json.dumps({"daily": {"time": ["2026-01-01"], **arrays}})


# The services run on executors, which cannot import this test module: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture(scope="module")
def plan(spark):
    rows = [("Alder", "GB", 51.0, 0.0), ("Birch", "PH", 14.0, 120.0), ("Cedar", "XK", 40.0, 20.0)]
    return ingest.ingest_request_plan(spark.createDataFrame(rows, LOCATIONS), dt.date(2026, 1, 15), years=1)


def test_live_feeds_are_retried_and_land_whole(spark, plan, tmp_path):
    feeds = fetch.LiveFeeds(partitions=2, transport=MadeUpServices(), sleep=[].append)
    store = TableStore(spark, str(tmp_path))
    runs = [fetch.fetch_and_land(store, feeds, *fetch.planned_requests(plan)) for _ in range(2)]
    tries = {}
    for r in runs[0][0].collect():
        tries.setdefault(r.city, []).append((r.attempt, r.http_status))
    assert {city: sorted(t) for city, t in tries.items()} == {
        "Alder": [(1, 200)],
        "Birch": [(1, 503), (2, 503), (3, 200)],
        "Cedar": [(1, None), (2, None), (3, None)],
    }
    weather, holidays = fetch.landed(store)
    # Both runs stay, and no id of the first occurs in the second.
    assert weather.count() == weather.select("response_id").distinct().count() == 14
    assert weather.select("request_id").distinct().count() == 6
    assert holidays.count() == holidays.select("response_id").distinct().count() == 12
    outcomes = {r.city: (r.attempts, r.succeeded) for r in landing.request_outcomes(runs[1][0]).collect()}
    assert outcomes == {"Alder": (1, True), "Birch": (3, True), "Cedar": (3, False)}
    assert sorted(r.city for r in landing.weather_payload_rows(runs[1][0]).collect()) == ["Alder", "Birch"]
    parsed = landing.holiday_payload_rows(holidays).collect()
    assert sorted({r.countryCode for r in parsed}) == ["GB", "PH"] and all(r.types == "Public" for r in parsed)


def test_recorded_feeds_answer_as_they_did(spark, tmp_path):
    def row(response, request, attempt, status, body):
        return (response, request, attempt, "Alder", "GB", 1.0, 2.0, "2026-01-01", "2026-01-02", status, T, body)

    weather = [
        row(5, 1, 1, 503, "late copy"), row(2, 1, 1, 503, "busy"), row(9, 1, 2, 200, "good"), row(10, 1, 3, 200, "not needed"),
        row(3, 2, 2, 400, "bad"), row(4, 2, 4, 200, "too late"),
        row(6, 3, 1, 200, None),
    ]
    calendars = [(8, "GB", 2026, 200, T, "second"), (7, "GB", 2026, 404, T, None), (1, "PH", 2026, 200, T, "[]")]
    spark.createDataFrame(weather, WEATHER_LANDING).write.parquet(str(tmp_path / "weather_landing.parquet"))
    spark.createDataFrame(calendars, HOLIDAY_LANDING).write.parquet(str(tmp_path / "holiday_landing.parquet"))
    found = jobs.fetch_and_land(spark, str(tmp_path), target=str(tmp_path / "run"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("weather", 1, None, None, 1, 0, 503, "busy"),
        ("weather", 1, None, None, 2, 5, 200, "good"),
        ("weather", 2, None, None, 1, 0, None, None),
        ("weather", 2, None, None, 2, 5, 400, "bad"),
        ("weather", 2, None, None, 3, 10, None, None),
        ("weather", 3, None, None, 1, 0, 200, None),
        ("holiday", None, "GB", 2026, 1, 0, 404, None),
        ("holiday", None, "PH", 2026, 1, 0, 200, "[]"),
    ], key=str)


def test_numbers_of_a_series_are_given_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert [store.reserve("runs"), TableStore(spark, str(tmp_path)).reserve("runs"), store.reserve("other")] == [1, 2, 1]


def test_union_batches_keeps_copies(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(1,)], "id int")
    out = ingest.union_batches([a, a, b]).collect()
    assert sorted((r.id, r.s or "") for r in out) == [(1, ""), (1, "x"), (1, "x")]
