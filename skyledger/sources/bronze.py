"""Readers for the input tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import limit_scans
from skyledger.sources.schemas import TABLE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of an input table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table (weather_obs, holiday_obs, locations, weather_landing, holiday_landing).

    However large the table is, each task reads a bounded part of it.
    """
    limit_scans(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def input_signature(spark: SparkSession, source_dir: str, names: list[str]) -> tuple:
    """Path, size and modification time of every file of input tables, to tell whether results are current."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


def read_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "weather_obs")


def read_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "holiday_obs")
