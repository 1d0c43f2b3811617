"""The streamed summary stays right whatever the order in which responses and calendars land."""

from __future__ import annotations

import datetime as dt
import json
import os

from skyledger.sources.schemas import HOLIDAY_LANDING, WEATHER_LANDING, WEATHER_MEASURES
from skyledger.streaming import summary_stream


def weather(response, hour, days, value, status=200):
    """A made-up response with the same value for every measure, rain negated."""
    arrays = {"time": days, **{m: [value] * len(days) for m in WEATHER_MEASURES[:2]}, WEATHER_MEASURES[2]: [-value] * len(days)}
    return (response, response, 1, "York", "gb", 1.0, 1.0, "a", "b", status, dt.datetime(2026, 2, 1, hour), json.dumps({"daily": arrays}))


def test_corrections_reach_every_figure(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()

    def run():
        found = summary_stream.run_summary_stream(spark, str(landing), f"{root}/tables", f"{root}/progress")
        return {(r.city, r.country_code, r.day_type): tuple(r[3:]) for r in found.collect()}

    def land(name, rows, schema):
        written = tmp_path / f"written-{name}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(written))
        (part,) = written.glob("part-*.parquet")
        os.link(part, landing / f"{name}.parquet")

    days = ["2026-01-01", "2026-01-02", "2026-02-01"]
    land("weather_landing-1", [weather(1, 5, days, 10.0), weather(2, 5, ["2026-01-09"], 1.0, 500)], WEATHER_LANDING)
    assert run() == {("York", "GB", "Regular Day"): (3, 10.0, 10.0, 0.0, 0.0)}

    # A calendar lands late, one day gets a newer reading, and an older response for all days comes last.
    feast = json.dumps([{"date": "2026-01-01", "name": name, "countryCode": "GB"} for name in ("Feast", "Fair")])
    at = dt.datetime(2026, 2, 1)
    land("holiday_landing-1", [(1, "GB", 2026, 200, at, feast), (2, "GB", 2027, 404, at, None)], HOLIDAY_LANDING)
    land("weather_landing-2", [weather(3, 7, days[1:2], -4.0), weather(4, 1, days, 99.0)], WEATHER_LANDING)
    want = {("York", "GB", "Holiday"): (1, 10.0, 10.0, 0.0, 0.0), ("York", "GB", "Regular Day"): (2, 3.0, 3.0, 2.0, 4.0)}
    assert run() == want
    assert run() == want
    assert spark.read.parquet(f"{root}/tables/{summary_stream.HOLIDAY_QUARANTINE}").select("response_id").collect() == [(2,)]
