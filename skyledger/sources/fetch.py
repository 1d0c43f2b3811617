"""Fetching the two feeds and landing every try, failures included.

A feed answers a table of requests with one row per try. `LiveFeeds` asks the two services from the executors:
requests are spread over a fixed number of partitions, which bounds how many run at once. `RecordedFeeds`
answers from earlier landings instead, so a run can be repeated without calling the services. Nothing is
parsed here: parsing runs later on the landed rows.

Each run takes a number that no other run has, and its response ids start from it.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.operators.ordering import sequential_ids
from skyledger.sources.schemas import HOLIDAY_LANDING, WEATHER_LANDING, WEATHER_MEASURES
from skyledger.sources.table_store import PartitionedTable, TableStore

# Feed endpoints and request settings: archive weather API and public holiday calendar API.
WEATHER_API_URL = "https://archive-api.open-meteo.com/v1/archive"
HOLIDAYS_API_URL = "https://date.nager.at/api/v3/PublicHolidays"
WEATHER_TIMEOUT_SECONDS = 60
HOLIDAY_TIMEOUT_SECONDS = 15
MAX_ATTEMPTS = 3
RETRY_BACKOFF_SECONDS = 5  # wait 5 s x attempt number between weather attempts
HOLIDAY_PAUSE_SECONDS = 0.5  # pause after each successful calendar request

# (url, query parameters, timeout in seconds) -> (HTTP status, body text); raises on a timeout or a
# connection failure.
Transport = Callable[[str, dict, float], tuple[int, str]]


def http_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """Plain HTTP GET with the standard library; an HTTP error status is returned, not raised."""
    query = urllib.parse.urlencode(params, doseq=True)
    full = f"{url}?{query}" if query else url
    try:
        with urllib.request.urlopen(full, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


#: A run's ids lie above its number times this, so a run can land about 10^12 tries.
IDS_PER_RUN = 1 << 40

# A try as a feed returns it: the landing columns without the response id, and the number of its request.
_NUMBER = StructField("number", LongType())
WEATHER_TRY = StructType([_NUMBER, *WEATHER_LANDING.fields[1:]])
HOLIDAY_TRY = StructType([_NUMBER, *HOLIDAY_LANDING.fields[1:]])
WEATHER_REQUEST = ["request_id", "city", "country_code", "latitude", "longitude", "start_date", "end_date"]
HOLIDAY_REQUEST = ["country_code", "year"]


class Feeds(Protocol):
    """Answers numbered requests with all their tries, as WEATHER_TRY and HOLIDAY_TRY rows."""

    def weather(self, requests: DataFrame) -> DataFrame: ...

    def holidays(self, requests: DataFrame) -> DataFrame: ...


def _now() -> pd.Timestamp:
    return pd.Timestamp.now(tz="UTC").tz_localize(None)


@dataclass(frozen=True)
class LiveFeeds:
    """The two services, asked by at most `partitions` tasks at once.

    A weather request gets up to MAX_ATTEMPTS tries, a calendar request one. `fields` are the daily weather
    fields to ask for.
    """

    partitions: int
    fields: Sequence[str] = tuple(WEATHER_MEASURES)
    transport: Transport = http_transport
    sleep: Callable[[float], None] = time.sleep

    def _answer(self, url: str, params: dict, timeout: float) -> tuple[int | None, str | None]:
        try:
            return self.transport(url, params, timeout)
        except Exception:  # a timeout or connection failure lands as a try without status
            return None, None

    def _weather_tries(self, request) -> Iterator[tuple]:
        params = {name: getattr(request, name) for name in ("latitude", "longitude", "start_date", "end_date")}
        params |= {"daily": ",".join(self.fields), "timezone": "auto"}
        asked = [getattr(request, name) for name in WEATHER_REQUEST]
        for attempt in range(1, MAX_ATTEMPTS + 1):
            status, body = self._answer(WEATHER_API_URL, params, WEATHER_TIMEOUT_SECONDS)
            yield (request.number, asked[0], attempt, *asked[1:], status, _now(), body)
            if status == 200:
                return
            if attempt < MAX_ATTEMPTS:
                self.sleep(RETRY_BACKOFF_SECONDS * attempt)

    def _holiday_tries(self, request) -> Iterator[tuple]:
        url = f"{HOLIDAYS_API_URL}/{int(request.year)}/{request.country_code}"
        status, body = self._answer(url, {}, HOLIDAY_TIMEOUT_SECONDS)
        yield (request.number, request.country_code, int(request.year), status, _now(), body)
        if status == 200:
            self.sleep(HOLIDAY_PAUSE_SECONDS)

    def _ask(self, requests: DataFrame, tries: Callable, schema: StructType) -> DataFrame:
        def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [row for request in batch.itertuples(index=False) for row in tries(request)]
                yield pd.DataFrame(rows, columns=schema.fieldNames())

        return requests.repartition(self.partitions, "number").mapInPandas(fetch, schema)

    def weather(self, requests: DataFrame) -> DataFrame:
        return self._ask(requests, self._weather_tries, WEATHER_TRY)

    def holidays(self, requests: DataFrame) -> DataFrame:
        return self._ask(requests, self._holiday_tries, HOLIDAY_TRY)


@dataclass(frozen=True)
class RecordedFeeds:
    """Earlier landings as feeds: each try gets the answer that the same try got then.

    If a try landed more than once, the lowest response id answers. A try that never landed times out.
    """

    weather_landing: DataFrame
    holiday_landing: DataFrame

    def weather(self, requests: DataFrame) -> DataFrame:
        answers = self.weather_landing.groupBy("request_id", "attempt").agg(
            F.min(F.struct("response_id", "http_status")).alias("answer")
        )
        succeeded = answers.where("answer.http_status = 200").groupBy("request_id").agg(F.min("attempt").alias("last"))
        last = F.least(F.coalesce("last", F.lit(MAX_ATTEMPTS)), F.lit(MAX_ATTEMPTS))
        tries = requests.join(succeeded, "request_id", "left").withColumn("attempt", F.explode(F.sequence(F.lit(1), last)))
        tries = tries.join(answers, ["request_id", "attempt"], "left").withColumn("response_id", F.col("answer.response_id"))
        return _answered(tries, self.weather_landing, WEATHER_TRY)

    def holidays(self, requests: DataFrame) -> DataFrame:
        answers = self.holiday_landing.groupBy(*HOLIDAY_REQUEST).agg(F.min("response_id").alias("response_id"))
        return _answered(requests.join(answers, HOLIDAY_REQUEST, "left"), self.holiday_landing, HOLIDAY_TRY)


def _answered(tries: DataFrame, landing: DataFrame, schema: StructType) -> DataFrame:
    """Tries with the status, time and body of the landed response that answers each."""
    answers = landing.select("response_id", "http_status", "fetched_at", "body")
    timed = F.coalesce("fetched_at", F.localtimestamp()).alias("fetched_at")
    found = tries.join(answers, "response_id", "left")
    return found.select(*[timed if name == "fetched_at" else name for name in schema.fieldNames()])


def planned_requests(plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weather and holiday requests of a request plan (see `ingest.ingest_request_plan`).

    The weather requests have no id yet; they get one that no other run has when they are fetched.
    """
    days = [F.date_format(day, "yyyy-MM-dd").alias(day) for day in ("start_date", "end_date")]
    weather = plan.where("request_type = 'weather'")
    weather = weather.select(F.lit(None).cast("long").alias("request_id"), *WEATHER_REQUEST[1:5], *days)
    return weather, plan.where("request_type = 'holiday'").select(*HOLIDAY_REQUEST)


def recorded_requests(weather_landing: DataFrame, holiday_landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The weather and holiday requests that landed tables hold tries of."""
    asked = F.min(F.struct("response_id", *WEATHER_REQUEST[1:])).alias("asked")
    weather = weather_landing.groupBy("request_id").agg(asked)
    weather = weather.select("request_id", *[F.col(f"asked.{name}") for name in WEATHER_REQUEST[1:]])
    return weather, holiday_landing.select(*HOLIDAY_REQUEST).distinct()


def _land(store: TableStore, table: str, tries: DataFrame, run: int, place: Column, schema: StructType) -> DataFrame:
    """Add a run's tries to a landing table and read them back."""
    landing = PartitionedTable(store, table, "run")
    rows = tries.withColumn("response_id", F.lit(run * IDS_PER_RUN) + place).select(*schema.fieldNames(), F.lit(run).alias("run"))
    landing.write(rows, [str(run)])
    return landing.read(schema, [str(run)])


def fetch_and_land(store: TableStore, feeds: Feeds, weather: DataFrame, holidays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fetch all requests and add every try to the tables `weather_landing` and `holiday_landing` of `store`.

    Returns the tries of this run. A failed request never stops the others; it stays visible through its tries.
    Runs are kept side by side, so landing needs no rewrite of earlier ones, and `landed` reads them all. Response
    ids, and the ids of weather requests that had none, are new in every run, also in two runs at the same time.
    """
    run = store.reserve("fetch_runs")

    def numbered(requests: DataFrame, columns: list[str]) -> DataFrame:
        order = [F.col(name).asc_nulls_last() for name in columns]
        return sequential_ids(requests.select(*columns), order, order, "number")

    asked = numbered(weather, WEATHER_REQUEST)
    asked = asked.withColumn("request_id", F.coalesce("request_id", F.lit(run * IDS_PER_RUN) + F.col("number")))
    place = F.col("number") * MAX_ATTEMPTS + F.col("attempt")
    return (
        _land(store, "weather_landing", feeds.weather(asked), run, place, WEATHER_LANDING),
        _land(store, "holiday_landing", feeds.holidays(numbered(holidays, HOLIDAY_REQUEST)), run, F.col("number"), HOLIDAY_LANDING),
    )


def landed(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """All tries of all runs in `store`: weather and holidays, ready to be parsed."""
    return (
        PartitionedTable(store, "weather_landing", "run").read(WEATHER_LANDING),
        PartitionedTable(store, "holiday_landing", "run").read(HOLIDAY_LANDING),
    )


def tries_report(weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Landed tries of both feeds in one table, with the pause that was due before each."""
    waited = ((F.col("attempt") - 1) * RETRY_BACKOFF_SECONDS).alias("waited_seconds")
    none = F.lit(None)
    return weather.select(
        F.lit("weather").alias("feed"), "request_id", none.cast("string").alias("country_code"),
        none.cast("int").alias("year"), "attempt", waited, "http_status", "body",
    ).unionByName(
        holidays.select(
            F.lit("holiday").alias("feed"), none.cast("long").alias("request_id"), "country_code", "year",
            F.lit(1).alias("attempt"), F.lit(0).alias("waited_seconds"), "http_status", "body",
        )
    )


# Every try of the landed requests, answered from the landings: a request is tried until status 200, three times at most.
FETCH_AND_LAND_SQL = """
WITH answers AS (
  SELECT * FROM weather_landing
  QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY response_id) = 1
),
requests AS (
  SELECT request_id, least(3, coalesce(min(attempt) FILTER (WHERE http_status = 200), 3)) AS last
  FROM answers GROUP BY request_id
),
tries AS (SELECT request_id, unnest(range(1, CAST(last AS BIGINT) + 1)) AS attempt FROM requests)
SELECT 'weather' AS feed, t.request_id, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS INTEGER) AS year,
  CAST(t.attempt AS INTEGER) AS attempt, CAST(5 * (t.attempt - 1) AS INTEGER) AS waited_seconds, a.http_status, a.body
FROM tries t LEFT JOIN answers a ON t.request_id = a.request_id AND t.attempt = a.attempt
UNION ALL
SELECT 'holiday', NULL, country_code, year, 1, 0, http_status, body FROM holiday_landing
QUALIFY row_number() OVER (PARTITION BY country_code, year ORDER BY response_id) = 1
"""
