"""Rounding helpers scale a double by 10^n in double arithmetic and round that half away from zero.

1.005 * 100 is 100.49999999999999 in binary, so it rounds down; 2.675 * 100 is exactly 267.5, so it
rounds up. This is what a C round() of the scaled value gives.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions.numeric import round_half_away, to_decimal_half_away
from skyledger.functions.text import trim_spaces


def c_round(x: float, n: int) -> float:
    """Round like C's round() applied to x * 10^n: half away from zero on the double's exact value."""
    y = x * 10**n
    return math.copysign(float(Decimal(abs(y)).quantize(Decimal(1), rounding=ROUND_HALF_UP)), y) / 10**n


def test_binary_halves(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-2.675,), (0.125,), (-0.04,), (None,)], "x double")
    rows = df.select(
        round_half_away("x", 2).alias("r"), to_decimal_half_away("x", 5, 2).alias("d")
    ).collect()
    assert [r.d for r in rows] == [Decimal("1.00"), Decimal("2.68"), Decimal("-2.68"), Decimal("0.13"),
                                   Decimal("-0.04"), None]
    assert [r.r for r in rows][:4] == [1.0, 2.68, -2.68, 0.13]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-999, max_value=999, allow_nan=False), min_size=1, max_size=50))
def test_matches_c_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    dec = [r[0] for r in df.select(to_decimal_half_away("x", 6, 2)).collect()]
    for v, g, d in zip(values, got, dec):
        assert g == c_round(v, 2)
        assert float(d) == c_round(v, 2)


def test_trim_keeps_tabs(spark):
    # Made-up padded names: no-break and ideographic spaces are trimmed, a tab is kept.
    df = spark.createDataFrame([("  Alder　",), ("\tBirch ",), (None,)], "s string")
    assert [r[0] for r in df.select(trim_spaces("s")).collect()] == ["Alder", "\tBirch", None]
    assert df.select(F.count("s")).first()[0] == 2
