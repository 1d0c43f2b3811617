"""Calendar parts and labels used by the date dimension and the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first.
MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# English day names in ISO order, Monday (1) first.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def iso_weekday(d: Column | str) -> Column:
    """ISO day of week as an int: Monday 1 ... Sunday 7."""
    return F.weekday(_col(d)) + F.lit(1)


def is_weekend(d: Column | str) -> Column:
    """True on ISO Saturday or Sunday; null for a null date."""
    return iso_weekday(d) >= F.lit(6)


def day_name(d: Column | str) -> Column:
    """English day name of a date."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), iso_weekday(d))


def month_abbr(month: Column | str) -> Column:
    """'Jan' ... 'Dec' for a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBR]), _col(month).cast("int"))


def month_label(month: Column | str) -> Column:
    """Two-digit month, a dash and the abbreviation, e.g. '01-Jan'."""
    m = _col(month).cast("int")
    return F.concat(F.lpad(m.cast("string"), 2, "0"), F.lit("-"), month_abbr(m))


def temperate_season(month: Column | str) -> Column:
    """Northern temperate season of a month: Dec-Feb Winter, Mar-May Spring, Jun-Aug Summer, else Autumn."""
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.between(3, 5), "Spring")
        .when(m.between(6, 8), "Summer")
        .otherwise("Autumn")
    )


def timestamp_text(ts: Column | str) -> Column:
    """A naive timestamp as 'yyyy-MM-dd HH:mm:ss' text."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def ntz_literal(ts: dt.datetime) -> Column:
    """A naive timestamp literal that does not depend on the session or process time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_day(text: Column | str) -> Column:
    """'yyyy-MM-dd' text to a naive timestamp at midnight; null if null or unparsable."""
    return F.try_to_date(_col(text), "yyyy-MM-dd").cast("timestamp_ntz")
