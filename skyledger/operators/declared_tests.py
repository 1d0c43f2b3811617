"""Data tests that the user declares, over any table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DataTest:
    """A test of `columns` of `table`. `parent` (table, columns) is needed by 'relationships' only.

    Kinds: 'not_null' counts rows with a null in a column; 'unique' values that repeat; 'not_negative' rows with a
    value below 0; 'ordered' rows whose first column is less than the second; 'relationships' rows whose values the
    parent lacks. All but 'not_null' pass over nulls.
    """

    table: str
    columns: tuple[str, ...]
    kind: str
    parent: tuple[str, tuple[str, ...]] | None = None


#: What bronze tables should hold.
BRONZE_TESTS = (
    *(DataTest("weather_obs", (c,), "not_null") for c in ("time", "city", "country_code")),
    DataTest("weather_obs", ("city", "country_code", "time"), "unique"),
    DataTest("weather_obs", ("precipitation_sum",), "not_negative"),
    DataTest("weather_obs", ("temperature_2m_max", "temperature_2m_min"), "ordered"),
    DataTest("weather_obs", ("city", "country_code"), "relationships", ("locations", ("city", "country_code"))),
    *(DataTest("holiday_obs", (c,), "not_null") for c in ("date", "name", "countryCode")),
    DataTest("holiday_obs", ("countryCode", "date", "name"), "unique"),
)


def _failing_row(test: DataTest) -> Column | None:
    """Whether a row fails, for the kinds that need nothing but the row."""
    columns = [F.col(c) for c in test.columns]
    if test.kind == "not_null":
        return reduce(or_, [c.isNull() for c in columns])
    if test.kind == "not_negative":
        return reduce(or_, [F.coalesce(c < 0, F.lit(False)) for c in columns])
    if test.kind == "ordered":
        return columns[0] < columns[1]
    return None


def _failures(test: DataTest, df: DataFrame, table: Callable[[str], DataFrame]) -> DataFrame:
    keys = df.select(*test.columns).where(reduce(and_, [F.col(c).isNotNull() for c in test.columns]))
    if test.kind == "unique":
        return keys.groupBy(*test.columns).agg(F.count("*").alias("times")).where("times > 1")
    parent, columns = test.parent
    return keys.join(table(parent).select(*columns).toDF(*test.columns).distinct(), list(test.columns), "left_anti")


def _check(test: DataTest, table: Callable[[str], DataFrame]) -> None:
    """Reject a test that names an unknown table (as `table` does), column or kind."""
    if test.kind not in {"not_null", "unique", "not_negative", "ordered", "relationships"}:
        raise ValueError(f"unknown kind of test: {test.kind}")
    if not test.columns or (test.kind == "ordered" and len(test.columns) != 2):
        raise ValueError(f"wrong number of columns for {test.kind}: {test.columns}")
    if (test.kind == "relationships") != (test.parent is not None):
        raise ValueError("a parent belongs to tests of relationships, and only to them")
    if test.parent and len(test.parent[1]) != len(test.columns):
        raise ValueError("a parent needs as many columns as the tested table")
    for name, columns in [(test.table, test.columns), *([test.parent] if test.parent else [])]:
        if unknown := set(columns) - set(table(name).columns):
            raise ValueError(f"{name} has no column {', '.join(sorted(unknown))}")


def run_declared_tests(tests: Sequence[DataTest], table: Callable[[str], DataFrame]) -> DataFrame:
    """One row per test with its number of failures. `table` gives a table by name.

    The whole list is checked first. Tests that look at single rows share one pass over their table.
    """
    if not tests:
        raise ValueError("no tests declared")
    for test in tests:
        _check(test, table)
    parts = []
    for name in dict.fromkeys(t.table for t in tests):
        own = [t for t in tests if t.table == name]
        by_row = [t for t in own if _failing_row(t) is not None]
        if by_row:
            counts = [F.struct(*_labels(t), F.count_if(_failing_row(t)).alias("failures")) for t in by_row]
            parts.append(table(name).agg(F.array(*counts).alias("found")).select(F.inline("found")))
        for t in own:
            if t not in by_row:
                parts.append(_failures(t, table(name), table).agg(F.count("*").alias("failures")).select(*_labels(t), "failures"))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


def _labels(test: DataTest) -> list[Column]:
    return [F.lit(test.table).alias("table_name"), F.lit(",".join(test.columns)).alias("column_names"), F.lit(test.kind).alias("test")]
