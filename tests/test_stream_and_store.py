"""The streaming loader survives restarts and late or repeated landings; tables are replaced atomically."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import tempfile

import duckdb
import pytest
from conftest import data_dir, rows_of
from pyspark.sql import functions as F

from skyledger.sources.bronze import read_table
from skyledger.sources.schemas import WEATHER_LANDING, WEATHER_MEASURES
from skyledger.sources.table_store import TableStore
from skyledger.streaming import weather_stream


def _expected(landing_path: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW weather_landing AS SELECT * FROM read_parquet('{landing_path}/*.parquet')")
    return rows_of(con.execute(weather_stream.STREAM_WEATHER_LANDING_SQL).fetchall())


def test_stream_restart_and_late_arrivals(spark):
    landing = read_table(spark, data_dir("odd"), "weather_landing")
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "landing")
    # Land the newest responses first and the oldest last, so late responses arrive after newer ones.
    ordered = landing.withColumn("_part", F.ntile(3).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.col("fetched_at").desc(), "response_id")
    ))
    for part in (1, 2, 3):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{src}/part{part}")
    tables, ckpt = os.path.join(work, "tables"), os.path.join(work, "ckpt")
    landed = os.path.join(work, "arrivals")
    os.makedirs(landed)

    def arrive(part):
        for name in os.listdir(f"{src}/part{part}"):
            if name.endswith(".parquet"):
                os.link(f"{src}/part{part}/{name}", f"{landed}/p{part}-{name}")

    arrive(1)
    weather_stream.run_weather_stream(spark, landed, tables, ckpt)  # first run, then stop
    arrive(2)
    arrive(3)
    # The copies of the first batch land again under new names: they must change nothing.
    for name in os.listdir(f"{src}/part1"):
        if name.endswith(".parquet"):
            os.link(f"{src}/part1/{name}", f"{landed}/again-{name}")
    final = weather_stream.run_weather_stream(spark, landed, tables, ckpt, max_files_per_trigger=1)
    got = rows_of(final.collect())
    want = _expected(landed)
    assert got == want
    keys = final.groupBy("date_key", "city", "country_code").count().where("count > 1").count()
    assert keys == 0


def test_failed_write_keeps_previous_table(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-test-"))
    store.write("t", spark.range(5))
    bad = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id"))  # fails under ANSI mode
    with pytest.raises(Exception):
        store.write("t", bad)
    assert store.read("t").count() == 5
    assert store.write_if_rows("t", spark.range(0)) is False
    assert store.read("t").count() == 5
    store.write("t", spark.range(7))
    assert store.read("t").count() == 7


def test_a_copy_that_lowers_an_id_changes_the_choice(spark, tmp_path):
    # Made-up responses fetched at the same time; the third is a copy of the first.
    at = dt.datetime(2026, 1, 20)

    def landed(response, value):
        arrays = {"time": ["2026-01-01"], **{m: [value] for m in WEATHER_MEASURES}}
        row = (response, 1, 1, "York", "GB", 1.0, 1.0, "a", "b", 200, at, json.dumps({"daily": arrays}))
        return spark.createDataFrame([row], WEATHER_LANDING)

    arrivals = [landed(10, 1.0), landed(5, 2.0), landed(3, 1.0)]
    for k, order in enumerate(itertools.permutations(arrivals)):
        store = TableStore(spark, str(tmp_path / str(k)))
        for batch_id, batch in enumerate(order):
            weather_stream.apply_batch(store, batch, batch_id)
        (day,) = weather_stream.daily_table(store).collect()
        assert (day.loaded_from, day.temperature_2m_max) == (5, 2.0)
