"""Sinks for BI tools: a table export and JSON record files of the raw reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyledger.operators import raw
from skyledger.sources.table_store import TableStore


def bi_tables(weather: DataFrame, holidays: DataFrame) -> dict[str, DataFrame]:
    """The six tables a BI store receives: both uncleaned inputs, the flat fact and three raw reports."""
    return {
        "weather": weather,
        "holidays": holidays,
        "fact_weather_holiday": raw.raw_flat_fact(weather, holidays),
        "summary_holiday_vs_regular": raw.raw_summary(weather, holidays),
        "per_holiday_weather": raw.raw_per_holiday(weather, holidays),
        "yearly_trend": raw.raw_yearly(weather),
    }


def _counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).cast(LongType()).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def bi_export(
    spark: SparkSession,
    weather: DataFrame,
    holidays: DataFrame,
    target: str,
    jdbc_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace the six BI tables in `target` and return the row count of each, read back from it.

    `target` is a JDBC URL (tables are overwritten through the JDBC writer; the driver class must be on
    the classpath) or a folder, where each table is a versioned Parquet table replaced atomically.
    """
    tables = bi_tables(weather, holidays)
    if target.startswith("jdbc:"):
        props = dict(jdbc_properties or {})
        for name, df in tables.items():
            df.write.jdbc(target, name, mode="overwrite", properties=props)
        return _counts({name: spark.read.jdbc(target, name, properties=props) for name in tables})
    store = TableStore(spark, target)
    for name, df in tables.items():
        store.write(name, df)
    return _counts({name: store.read(name) for name in tables})


def json_reports(weather: DataFrame, holidays: DataFrame) -> dict[str, DataFrame]:
    """The seven named raw reports served as JSON records, in the shape of the JSON report feed: the summary
    without the rain total, the yearly report without the day count, the wettest holidays in rank order."""
    return {
        "summary": raw.raw_summary(weather, holidays).drop("total_precipitation"),
        "per_holiday": raw.raw_per_holiday(weather, holidays),
        "yearly": raw.raw_yearly(weather).drop("days_recorded"),
        "monthly": raw.raw_monthly(weather, holidays),
        "rain_probability": raw.raw_rain_probability(weather, holidays),
        "wettest_holidays": raw.raw_wettest_holidays(weather, holidays).orderBy("rank").drop("rank"),
        "timeline": raw.raw_timeline(weather, holidays),
    }


def report_json_export(spark: SparkSession, weather: DataFrame, holidays: DataFrame, target: str) -> DataFrame:
    """Write each raw report as JSON record files under `target/<report>`, nulls kept as JSON null.

    Returns one row per report with its path and the number of records read back.
    """
    reports = json_reports(weather, holidays)
    written = {}
    for name, df in reports.items():
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
        written[name] = spark.read.schema(df.schema).json(path)
    counts = _counts(written).withColumnRenamed("table_name", "report")
    return counts.withColumn("path", F.concat(F.lit(f"{target.rstrip('/')}/"), F.col("report")))
