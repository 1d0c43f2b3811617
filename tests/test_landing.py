"""Validation and flattening of landed responses, on made-up response bodies for each case."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import data_dir

from skyledger.plans import jobs
from skyledger.sources import ingest, landing
from skyledger.sources.bronze import read_table
from skyledger.sources.schemas import BRONZE_WEATHER, HOLIDAY_LANDING, WEATHER_LANDING
from skyledger.sources.table_store import TableStore

T = dt.datetime(2026, 1, 20, 6, 0, 0)


def daily(**arrays):
    return json.dumps({"latitude": 1.0, "daily": arrays})


OK = daily(
    time=["2026-01-01", "2026-01-02", "bad-day"],
    temperature_2m_max=[1.5, None, 3.0],
    temperature_2m_min=[0.5, 0.1, 2.0],
    precipitation_sum=[0.0, 2.5, None],
    wind=[1, 2, 3],  # an extra array is ignored
)

# Made-up landed attempts, one per verdict.
CASES = {
    1: (503, '{"error": true}', "http_error"),
    2: (None, None, "http_error"),
    3: (200, None, "no_body"),
    4: (200, "not json", "bad_json"),
    5: (200, "[1, 2]", "bad_json"),
    6: (200, '{"latitude": 1}', "no_daily"),
    7: (200, daily(time=["2026-01-01"], temperature_2m_max=[1.0], temperature_2m_min=[0.0]), "missing_array"),
    8: (200, daily(time=["2026-01-01"], temperature_2m_max=[1.0, 2.0], temperature_2m_min=[0.0],
                   precipitation_sum=[0.0]), "ragged"),
    9: (200, daily(time=[], temperature_2m_max=[], temperature_2m_min=[], precipitation_sum=[]), "empty"),
    10: (200, OK, "ok"),
    11: (200, OK, "ok"),  # the same response landed twice under another id
}


def weather_landing(spark):
    rows = [
        (rid, 100 + rid, 1, "Alder", "GB", 51.0, 0.0, "2021-01-01", "2026-01-01", status, T, body)
        for rid, (status, body, _) in CASES.items()
    ]
    rows[-1] = (11, 110, 1, "Alder", "GB", 51.0, 0.0, "2021-01-01", "2026-01-01", 200, T, OK)
    rows[-2] = (10, 110, 1, "Alder", "GB", 51.0, 0.0, "2021-01-01", "2026-01-01", 200, T, OK)
    return spark.createDataFrame(rows, WEATHER_LANDING)


def test_audit_verdicts(spark):
    got = {r.response_id: (r.reason, r.n_days) for r in landing.weather_payload_audit(weather_landing(spark)).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[2] for k, v in CASES.items()}
    assert got[10][1] == 3 and got[9][1] == 0 and got[6][1] is None


def test_rows_from_valid_responses_only(spark):
    rows = sorted(landing.weather_payload_rows(weather_landing(spark)).collect(), key=lambda r: str(r.time))
    assert {r.response_id for r in rows} == {10}  # the copy with id 11 collapses into 10
    assert [(r.time, r.temperature_2m_max, r.precipitation_sum) for r in rows] == [
        (dt.datetime(2026, 1, 1), 1.5, 0.0),
        (dt.datetime(2026, 1, 2), None, 2.5),
        (None, 3.0, None),
    ]


def test_many_copies_collapse_without_a_list_of_their_ids(spark):
    rows = spark.range(3000).selectExpr("id AS response_id", "IF(id % 3 = 0, NULL, id % 3) AS city", "IF(id % 3 = 1, NULL, 'x') AS body")
    found = landing.dedup_landings(rows)
    assert sorted(r.response_id for r in found.collect()) == [0, 1, 2]
    assert "collect_" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_request_outcomes_keep_failures(spark):
    rows = [
        (1, 7, 1, "Alder", "GB", 1.0, 1.0, "a", "b", 503, T, "{}"),
        (2, 7, 2, "Alder", "GB", 1.0, 1.0, "a", "b", 200, T + dt.timedelta(seconds=10), OK),
        (3, 8, 1, "Birch", "PH", 1.0, 1.0, "a", "b", 503, T, "{}"),
        (4, 8, 2, "Birch", "PH", 1.0, 1.0, "a", "b", None, T + dt.timedelta(seconds=10), None),
        (5, 8, 2, "Birch", "PH", 1.0, 1.0, "a", "b", None, T + dt.timedelta(seconds=10), None),  # landed twice
    ]
    out = {r.request_id: r for r in landing.request_outcomes(spark.createDataFrame(rows, WEATHER_LANDING)).collect()}
    assert (out[7].attempts, out[7].final_status, out[7].succeeded) == (2, 200, True)
    assert (out[8].attempts, out[8].final_status, out[8].succeeded) == (2, None, False)


def test_holiday_rows_and_types(spark):
    body = json.dumps(
        [
            {"date": "2026-01-01", "localName": "Nyar", "name": "New Year", "countryCode": "GB", "fixed": True,
             "global": True, "counties": None, "launchYear": 1900, "types": ["Public", "Bank"]},
            {"date": "2026-05-01", "localName": None, "name": "May Day", "countryCode": "GB", "fixed": False,
             "global": False, "types": []},
            {"date": "2026-06-01", "name": "Bare", "countryCode": "GB", "fixed": True, "global": True,
             "types": "Optional"},
            {"date": "not-a-date", "name": "Odd", "countryCode": "GB", "types": None},
        ]
    )
    rows = [
        (1, "GB", 2026, 200, T, body),
        (2, "GB", 2026, 200, T, body),  # landed twice
        (3, "GB", 2027, 200, T, "[]"),
        (4, "XK", 2026, 404, T, None),
        (5, "GB", 2025, 500, T, None),
    ]
    out = landing.holiday_payload_rows(spark.createDataFrame(rows, HOLIDAY_LANDING)).collect()
    assert {r.response_id for r in out} == {1}
    types = {r.name: r.types for r in out}
    assert types == {"New Year": "Public,Bank", "May Day": "", "Bare": "Optional", "Odd": None}
    dates = {r.name: r.date for r in out}
    assert dates["New Year"] == dt.datetime(2026, 1, 1) and dates["Odd"] is None


def test_chosen_fields_lose_no_row(spark, tmp_path):
    # Made-up bodies: with and without snow depth, no array, and one of another length.
    bodies = {
        1: daily(time=["2026-01-01", "2026-01-02"], snow_depth_max=[0.5, None], wind=[1]),
        2: daily(time=["2026-01-01"], temperature_2m_max=[3]),
        3: daily(time=["2026-01-01"], snow_depth_max="deep"),
        4: daily(time=["2026-01-01"], snow_depth_max=[1, 2]),
        5: daily(time=[], snow_depth_max=[]),
        6: daily(snow_depth_max=[1]),
    }
    rows = [(i, i, 1, f"c{i}", "GB", 1.0, 1.0, "a", "b", 200, T, body) for i, body in bodies.items()]
    spark.createDataFrame(rows, WEATHER_LANDING).write.parquet(str(tmp_path / "weather_landing.parquet"))
    spark.createDataFrame([], BRONZE_WEATHER).write.parquet(str(tmp_path / "weather_obs.parquet"))
    target = str(tmp_path / "run")
    found = jobs.ingest_chosen_fields(spark, str(tmp_path), ["snow_depth_max", "temperature_2m_max"], target=target)
    assert found.columns == ["time", "snow_depth_max", "temperature_2m_max", "city", "country_code", *ingest.LINEAGE_COLUMNS]
    assert sorted((r.city, r.time.day, r.snow_depth_max, r.temperature_2m_max) for r in found.collect()) == [
        ("c1", 1, 0.5, None), ("c1", 2, None, None), ("c2", 1, None, 3.0), ("c3", 1, None, None),
    ]
    reasons = {r.response_id: r.reason for r in TableStore(spark, target).read("weather_quarantine").collect()}
    assert reasons == {4: "ragged", 5: "empty", 6: "missing_array"}
    for fields in (["city"], ["a", "A"]):
        with pytest.raises(ValueError):
            ingest.weather_batch(spark.createDataFrame([], WEATHER_LANDING), T, fields)


def test_response_texts_stay_where_they_are(spark):
    stored = read_table(spark, data_dir("sf0.01"), "weather_landing")
    plan = landing.dedup_landings(stored)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
