"""Doubtful readings, spells, climate zones and changed figures, against plain loops over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from skyledger.operators import climate

DAY = dt.timedelta(days=1)
TYPES = (
    "date_key date, city string, country_code string, temperature_2m_max double, temperature_2m_min double, "
    "precipitation_sum double, is_holiday boolean"
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    found = []
    for city, country in (("X", "AA"), ("Y", "AA"), ("X", "BB")):
        high = low = rain = 0.0
        for n in range(900):
            if rng.random() < 0.6:  # values often stay for some days
                high, low = round(rng.gauss(15, 6), 1), round(rng.gauss(5, 4), 1)
            if rng.random() < 0.15:
                rain = rng.choice([0.0, 0.0, 2.5, -1.0])
            values = [None if rng.random() < 0.03 else v for v in (90.0 if n == 400 else high, low, rain)]
            if rng.random() < 0.97:
                found.append((dt.date(2023, 1, 1) + n * DAY, city, country, *values, rng.random() < 0.1))
    return found


def by_place(rows):
    places = {}
    for r in sorted(rows):
        places.setdefault(r[1:3], []).append(r)
    return places


def runs(rows, alike):
    """Lists of rows of consecutive days, each alike to the one before."""
    out = []
    for r in rows:
        if out and r[0] - out[-1][-1][0] == DAY and alike(out[-1][-1], r):
            out[-1].append(r)
        else:
            out.append([r])
    return out


def test_suspect_readings(spark, rows):
    want = set()
    for place, own in by_place(rows).items():
        for r in own:
            if None not in r[3:5] and r[3] < r[4]:
                want.add((r[0], *place, "max_below_min"))
            if r[5] is not None and r[5] < 0:
                want.add((r[0], *place, "negative_rain"))
            for at, reason in ((3, "unusual_max"), (4, "unusual_min")):
                month = [x[at] for x in own if x[at] is not None and x[0].month == r[0].month]
                if r[at] is not None and abs(r[at] - statistics.fmean(month)) > 4 * statistics.stdev(month):
                    want.add((r[0], *place, reason))
        for run in runs(own, lambda a, b: None not in a[3:5] and a[3:5] == b[3:5]):
            want |= {(r[0], *place, "unchanging") for r in run if len(run) >= 5}
    found = climate.suspect_readings(spark.createDataFrame(rows, TYPES)).collect()
    assert len(found) == len(want) and {tuple(r[:4]) for r in found} == want
    assert {r[3] for r in want} >= {"max_below_min", "negative_rain", "unusual_max", "unchanging"}


def test_equal_readings_are_not_unusual(spark):
    rows = [(dt.date(2024, 1, 1) + 2 * n * DAY, "X", "AA", 0.1, 0.1, None, False) for n in range(15)]
    assert climate.suspect_readings(spark.createDataFrame(rows, TYPES)).isEmpty()


def test_spells(spark, rows):
    rows = [(*r[:5], None if r[5] is None else max(r[5], 0.0), r[6]) for r in rows]
    want = {}
    for place, own in by_place(rows).items():
        usual = {m: statistics.fmean(r[3] for r in own if r[3] is not None and r[0].month == m) for m in range(1, 13)}
        kinds = {
            "hot": (3, lambda r: r[3] is not None and r[3] - usual[r[0].month] >= 5),
            "cold": (3, lambda r: r[3] is not None and r[3] - usual[r[0].month] <= -5),
            "dry": (7, lambda r: r[5] == 0),
            "wet": (7, lambda r: r[5] is not None and r[5] > 0),
        }
        for kind, (least, fits) in kinds.items():
            for run in runs([r for r in own if fits(r)], lambda a, b: True):
                if len(run) >= least:
                    highs = [r[3] for r in run if r[3] is not None]
                    want[(*place, kind, run[0][0])] = (run[-1][0], len(run), sum(r[6] for r in run), statistics.fmean(highs), sum(r[5] or 0 for r in run))
    found = {tuple(r[:4]): r for r in climate.weather_spells(spark.createDataFrame(rows, TYPES)).collect()}
    assert found.keys() == want.keys() and {k[2] for k in want} == {"hot", "cold", "dry", "wet"}
    for key, (end, days, holidays, high, rain) in want.items():
        r = found[key]
        if key[2] in ("dry", "wet"):
            assert r.total_precipitation == pytest.approx(rain, abs=2e-6)
        assert (r.end_date, r.days, r.holiday_days) == (end, days, holidays) and r.avg_max_temp == pytest.approx(high, abs=2e-6)


def test_climate_zones(spark):
    warm = {m: 10.0 if 4 <= m <= 9 else 0.0 for m in range(1, 13)}
    places = {  # mean temperature and daily rain by month
        "wet all year": ({m: t + 5 for m, t in warm.items()}, dict.fromkeys(warm, 3.0), "Temperate"),
        "dry": (warm, dict.fromkeys(warm, 0.1), "Arid"),
        "summer rain": (warm, {m: 2.0 if t else 0.0 for m, t in warm.items()}, "Arid"),  # 366 mm, limit 380
        "winter rain": (warm, {m: 0.0 if t else 2.0 for m, t in warm.items()}, "Cold"),  # 364 mm, limit 100
        "southern": ({m: 10 - t for m, t in warm.items()}, {m: 2.0 if t else 0.0 for m, t in warm.items()}, "Cold"),
        "hot": (dict.fromkeys(warm, 18.0), dict.fromkeys(warm, 9.0), "Tropical"),
        "icy": (dict.fromkeys(warm, 9.9), dict.fromkeys(warm, 9.0), "Polar"),
        "no June": ({m: t for m, t in warm.items() if m != 6}, warm, "Unknown"),
    }
    rows = [
        (dt.date(year, m, 1), city, "AA", t + 4, t - 4, rain[m], False)
        for city, (temperature, rain, _) in places.items() for m, t in temperature.items() for year in (2023, 2024)
    ]
    rows += [(dt.date(2023, 6, 1), "no June", "AA", 1.0, None, 1.0, False)]
    found = {r.city: r for r in climate.location_climate_zones(spark.createDataFrame(rows, TYPES)).collect()}
    assert {c: r.climate_zone for c, r in found.items()} == {c: p[2] for c, p in places.items()}
    assert (found["summer rain"].annual_mean_temp, found["summer rain"].annual_precipitation) == (5.0, 366.0)
    assert found["no June"][3:] == (None, None)
