"""Rounding and averaging helpers with the semantics the reports promise.

Reports round "half away from zero" on the binary value of a double, as a C `round()` does. Spark's
`round` on a double rounds the shortest decimal text instead (1.005 becomes 1.01), so every helper scales
first and rounds to an integer: for a double `x`, `x * 10^n` is a double whose shortest text lies on the
same side of .5 as its binary value, so both rules agree.

Means of decimal measures are taken as the exact decimal sum divided by the count. The sum is scaled to
an integer before the division so that the double result is one correctly rounded quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType


def round_half_away(x: Column | str, n: int) -> Column:
    """Round a double half away from zero to n places, on its binary value; null stays null."""
    x = F.col(x) if isinstance(x, str) else x
    scale = float(10**n)
    return (F.round(x.cast(DoubleType()) * F.lit(scale), 0) / F.lit(scale)).cast(DoubleType())


def to_decimal_half_away(x: Column | str, precision: int, scale: int) -> Column:
    """Cast a double to DECIMAL(precision, scale): scale by 10^scale as a double, round half away from zero.

    The scaled value is split into its integer part and fraction with exact double arithmetic, so the
    rounding needs no BigDecimal per row. The rounded integer divided by 10^scale is the double nearest
    that decimal, which casts to exactly it. NaN and values that do not fit fail the job.
    """
    x = F.col(x) if isinstance(x, str) else x
    factor = float(10**scale)
    x = F.when(F.isnan(x.cast(DoubleType())), F.raise_error(F.lit("NaN is no decimal"))).otherwise(x.cast(DoubleType()))
    scaled = x * F.lit(factor)
    whole = F.floor(F.abs(scaled))
    magnitude = F.when(F.abs(scaled) - whole >= F.lit(0.5), whole + F.lit(1)).otherwise(whole)
    rounded = F.when(scaled < 0, -magnitude).otherwise(magnitude)
    return (rounded.cast(DoubleType()) / F.lit(factor)).cast(DecimalType(precision, scale))


# Decimal that raw double readings are summed in: exact for readings with up to four places, and its
# sum stays within 28 digits of precision.
RAW_DECIMAL = DecimalType(18, 4)


def exact_mean(x: Column | str, scale: int = 2) -> Column:
    """Aggregate: mean of the non-null decimal values (with `scale` places) as a double; null if none."""
    x = F.col(x) if isinstance(x, str) else x
    factor = 10**scale
    numerator = (F.sum(x) * F.lit(factor)).cast(DoubleType())
    denominator = (F.count(x) * F.lit(factor)).cast(DoubleType())
    return F.try_divide(numerator, denominator)


def mean_rounded(x: Column | str, n: int, scale: int = 2) -> Column:
    """Aggregate: exact mean of decimal values rounded half away from zero to n places."""
    return round_half_away(exact_mean(x, scale), n)


def raw_mean(x: Column | str) -> Column:
    """Aggregate: mean of non-null doubles, summed as decimals so the result does not depend on row order."""
    x = F.col(x) if isinstance(x, str) else x
    return exact_mean(x.cast(RAW_DECIMAL), RAW_DECIMAL.scale)


def raw_mean_rounded(x: Column | str, n: int) -> Column:
    """Aggregate: raw_mean rounded half away from zero to n places."""
    return round_half_away(raw_mean(x), n)


def raw_sum_rounded(x: Column | str, n: int) -> Column:
    """Aggregate: sum of doubles (exact, via decimals) rounded half away from zero to n places, as a double."""
    x = F.col(x) if isinstance(x, str) else x
    return F.round(F.sum(x.cast(RAW_DECIMAL)), n).cast(DoubleType())


def decimal_sum_rounded(x: Column | str, n: int) -> Column:
    """Aggregate: decimal sum rounded half away from zero to n places, as DECIMAL(38, n); null if all null."""
    x = F.col(x) if isinstance(x, str) else x
    return F.round(F.sum(x), n).cast(DecimalType(38, n))


def percent(part: Column, whole: Column, n: int = 1) -> Column:
    """100 * part / whole as a double rounded half away from zero to n places; null when whole is 0."""
    share = F.try_divide(F.lit(100.0) * part.cast(DoubleType()), whole.cast(DoubleType()))
    return round_half_away(share, n)


def raw_percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as an unrounded double; null when whole is 0."""
    return F.try_divide(F.lit(100.0) * part.cast(DoubleType()), whole.cast(DoubleType()))
