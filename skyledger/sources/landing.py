"""Landed feed responses: deduplication, validation and flattening into bronze rows.

Fetches land as one row per HTTP attempt with the response text in `body`, so task retries never repeat
a request and parsing can be re-run. Everything here is JVM-side JSON handling
(`from_json`, `json_object_keys`, `json_array_length`, `inline`) on executors; bodies are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, MapType, StringType, StructField, StructType

from skyledger.functions.calendar import parse_day
from skyledger.session import materialize
from skyledger.sources.schemas import HOLIDAY_ELEMENT, WEATHER_MEASURES


def dedup_landings(landing: DataFrame, id_col: str = "response_id") -> DataFrame:
    """Collapse rows equal in every column except the id into one, keeping the lowest id.

    Bodies are compared through a SHA-256 digest and their length, so grouping shuffles short keys only. The ids
    of later copies are few and are written first: Spark then knows their size and sends them to the response
    texts, which stay where they are.
    """
    others = [c for c in landing.columns if c not in (id_col, "body")]
    digest = []
    if "body" in landing.columns:
        digest = [F.sha2(F.col("body"), 256).alias("_body_sha"), F.length("body").alias("_body_len")]
    keys = landing.select(id_col, *others, *digest)
    group = [c for c in keys.columns if c != id_col]
    copies = keys.groupBy(*group).agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    copies = copies.select(*[F.col(c).alias(f"_of_{c}") for c in group], "_first")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group])
    later = keys.join(copies, same & (F.col(id_col) > F.col("_first"))).select(id_col)
    return landing.join(materialize(later), id_col, "left_anti")


# The `daily` object of a weather body with each member kept as its raw JSON text.
DAILY_AS_TEXT = StructType([StructField("daily", MapType(StringType(), StringType()), True)])


def _with_verdict(landing: DataFrame, fields: Sequence[str] = WEATHER_MEASURES, optional: bool = False) -> DataFrame:
    """Add `_daily` (daily members as JSON text), `n_days` and `reason` with one parse of each body.

    `fields` are the daily arrays that must be as long as the days. They must all be there unless `optional`.
    Each body is parsed twice in all: once to check it is a JSON object, once into the `daily` map. The
    array texts taken from the map are then measured, not the whole body again.
    """
    body = F.col("body")
    daily = F.from_json(body, DAILY_AS_TEXT).getField("daily")
    with_daily = landing.withColumn("_daily", daily)
    d = F.col("_daily")
    first, *lengths = [F.json_array_length(d.getItem(name)) for name in ("time", *fields)]
    any_missing = reduce(lambda a, b: a | b, [n.isNull() for n in ([first] if optional else [first, *lengths])])
    ragged = reduce(lambda a, b: a | b, [F.coalesce(n != first, F.lit(False)) for n in lengths], F.lit(False))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "http_error")
        .when(body.isNull(), "no_body")
        .when(F.json_object_keys(body).isNull(), "bad_json")
        .when(d.isNull(), "no_daily")
        .when(any_missing, "missing_array")
        .when(ragged, "ragged")
        .when(first == 0, "empty")
        .otherwise("ok")
    )
    return with_daily.withColumn("n_days", first.cast(IntegerType())).withColumn("reason", reason)


def weather_payload_audit(landing: DataFrame) -> DataFrame:
    """One verdict per landed weather response, the first that applies:

    'http_error' (status missing or not 200), 'no_body', 'bad_json' (not a JSON object), 'no_daily',
    'missing_array' (a daily array absent or not an array), 'ragged' (lengths differ), 'empty', else 'ok'.
    n_days is the length of daily.time when it is an array. Extra fields and arrays are ignored.
    """
    return _with_verdict(landing).select("response_id", "request_id", "http_status", "n_days", "reason")


def _parse_day(text: Column) -> Column:
    """'yyyy-MM-dd' text to a naive timestamp at midnight; null if null or unparsable."""
    return parse_day(text)


def weather_payload_rows(
    landing: DataFrame,
    carried: Sequence[str] = (),
    fields: Sequence[str] = WEATHER_MEASURES,
    optional: bool = False,
) -> DataFrame:
    """One row per location and day from the valid weather responses (landing copies collapsed first).

    Each index of the daily arrays gives a row: the day parsed at midnight and the measures as doubles
    (JSON null, or text that is not a number, gives null). Nothing else is cleaned. `carried` names further
    columns of the landing table to keep. `fields` are the daily measures to read; with `optional`, a response
    that lacks one of them still counts and gives nulls there.

    A response holds years of days and takes long to parse. A file may hold thousands in one piece that a single task
    reads, so they are spread over all tasks first.
    """
    checked = _with_verdict(dedup_landings(landing).repartition("response_id"), fields, optional)

    def entries(name: str) -> Column:
        # A missing array becomes an empty one, which is filled up with nulls to the number of days.
        return F.coalesce(F.from_json(F.col("_daily").getItem(name), ArrayType(StringType())), F.array()).alias(name)

    arrays = [entries(name) for name in ("time", *fields)]
    # Responses that are not 'ok' generate no rows. Generating from a conditional array, instead of
    # filtering first, keeps the filter from being pushed below the parse and repeating it.
    days = F.when(F.col("reason") == "ok", F.arrays_zip(*arrays))
    rows = checked.select("response_id", "request_id", "city", "country_code", *carried, F.inline(days))
    return rows.select(
        "response_id",
        "request_id",
        _parse_day(F.col("time")).alias("time"),
        *[F.col(m).try_cast(DoubleType()).alias(m) for m in fields],
        "city",
        "country_code",
        *carried,
    )


def weather_quarantine(
    landing: DataFrame, fields: Sequence[str] = WEATHER_MEASURES, optional: bool = False
) -> DataFrame:
    """Landed weather responses that must not be parsed, with their verdict."""
    return _with_verdict(landing, fields, optional).where(F.col("reason") != "ok").drop("_daily", "n_days")


def request_outcomes(landing: DataFrame) -> DataFrame:
    """Final outcome of every landed weather request after retries (failed requests stay visible).

    attempts counts distinct attempt numbers; final_status is the status of the highest attempt;
    succeeded is true if any attempt returned 200.
    """
    unique = dedup_landings(landing)
    last = F.max(F.struct("attempt", "fetched_at", "response_id", "http_status"))
    return unique.groupBy("request_id").agg(
        F.min("city").alias("city"),
        F.min("country_code").alias("country_code"),
        F.count_distinct("attempt").cast(IntegerType()).alias("attempts"),
        last.getField("http_status").alias("final_status"),
        F.coalesce(F.max(F.col("http_status") == 200), F.lit(False)).alias("succeeded"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).select(
        "request_id",
        "city",
        "country_code",
        "attempts",
        "final_status",
        "succeeded",
        "first_fetched_at",
        "last_fetched_at",
    )


def _types_text(raw: Column) -> Column:
    """A holiday's `types` as text: a JSON list joined with ',', a bare string kept, null stays null."""
    as_list = F.from_json(raw, ArrayType(StringType()))
    return F.when(raw.startswith("["), F.array_join(as_list, ",")).otherwise(raw)


def holiday_payload_rows(landing: DataFrame) -> DataFrame:
    """One row per holiday from the successful calendar responses (landing copies collapsed first).

    Only status 200 with a body that is a JSON array contributes; '[]' gives no rows. Seven fields are
    kept; the type list is joined with ',' (an empty list gives '').
    """
    unique = dedup_landings(landing)
    ok = unique.where((F.col("http_status") == 200) & F.json_array_length("body").isNotNull())
    parsed = ok.select("response_id", F.inline(F.from_json("body", ArrayType(HOLIDAY_ELEMENT))))
    return parsed.select(
        "response_id",
        _parse_day(F.col("date")).alias("date"),
        "localName",
        "name",
        "countryCode",
        "fixed",
        "global",
        _types_text(F.col("types")).alias("types"),
    )


def holiday_errors(landing: DataFrame) -> DataFrame:
    """Landed calendar responses that were skipped (an error status or a body that is not a list)."""
    return landing.where(
        F.col("http_status").isNull()
        | (F.col("http_status") != 200)
        | F.json_array_length("body").isNull()
    ).drop("body")


# ---------------------------------------------------------------- expected-result SQL over the landing tables

# Landed weather responses without later copies.
DEDUP_WEATHER_SQL = """
SELECT * FROM weather_landing
QUALIFY response_id = min(response_id) OVER (PARTITION BY request_id, attempt, city, country_code, latitude,
  longitude, start_date, end_date, http_status, fetched_at, body)
"""

# One verdict per landed weather response.
WEATHER_PAYLOAD_AUDIT_SQL = """
WITH v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM weather_landing)
SELECT response_id, request_id, http_status,
  CASE WHEN json_type(j, '$.daily.time') = 'ARRAY' THEN CAST(json_array_length(j, '$.daily.time') AS INTEGER)
  END AS n_days,
  CASE
    WHEN http_status IS NULL OR http_status != 200 THEN 'http_error'
    WHEN body IS NULL THEN 'no_body'
    WHEN j IS NULL OR json_type(j) != 'OBJECT' THEN 'bad_json'
    WHEN coalesce(json_type(j, '$.daily'), 'NULL') != 'OBJECT' THEN 'no_daily'
    WHEN coalesce(json_type(j, '$.daily.time'), '') != 'ARRAY'
      OR coalesce(json_type(j, '$.daily.temperature_2m_max'), '') != 'ARRAY'
      OR coalesce(json_type(j, '$.daily.temperature_2m_min'), '') != 'ARRAY'
      OR coalesce(json_type(j, '$.daily.precipitation_sum'), '') != 'ARRAY' THEN 'missing_array'
    WHEN json_array_length(j, '$.daily.temperature_2m_max') != json_array_length(j, '$.daily.time')
      OR json_array_length(j, '$.daily.temperature_2m_min') != json_array_length(j, '$.daily.time')
      OR json_array_length(j, '$.daily.precipitation_sum') != json_array_length(j, '$.daily.time')
      THEN 'ragged'
    WHEN json_array_length(j, '$.daily.time') = 0 THEN 'empty'
    ELSE 'ok' END AS reason
FROM v
"""

# Final outcome per weather request.
REQUEST_OUTCOMES_SQL = f"""
WITH u AS ({DEDUP_WEATHER_SQL})
SELECT request_id, min(city) AS city, min(country_code) AS country_code,
  CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
  arg_max_null(http_status, (attempt, fetched_at, response_id)) AS final_status,
  coalesce(bool_or(http_status = 200), false) AS succeeded,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM u GROUP BY request_id
"""

# One row per day of every valid weather response.
WEATHER_PAYLOAD_ROWS_SQL = f"""
WITH u AS ({DEDUP_WEATHER_SQL}),
audit AS ({WEATHER_PAYLOAD_AUDIT_SQL}),
ok AS (SELECT u.* FROM u JOIN audit a ON u.response_id = a.response_id WHERE a.reason = 'ok'),
idx AS (SELECT ok.*, unnest(range(CAST(json_array_length(body, '$.daily.time') AS BIGINT))) AS i FROM ok)
SELECT response_id, request_id,
  CAST(try_strptime(json_extract_string(body, '$.daily.time[' || i || ']'), '%Y-%m-%d') AS TIMESTAMP) AS time,
  TRY_CAST(json_extract_string(body, '$.daily.temperature_2m_max[' || i || ']') AS DOUBLE) AS temperature_2m_max,
  TRY_CAST(json_extract_string(body, '$.daily.temperature_2m_min[' || i || ']') AS DOUBLE) AS temperature_2m_min,
  TRY_CAST(json_extract_string(body, '$.daily.precipitation_sum[' || i || ']') AS DOUBLE) AS precipitation_sum,
  city, country_code
FROM idx
"""

_DEDUP_HOLIDAY_SQL = """
SELECT * FROM holiday_landing
QUALIFY response_id = min(response_id) OVER (PARTITION BY country_code, year, http_status, fetched_at, body)
"""

# One row per holiday of every successful calendar response.
HOLIDAY_PAYLOAD_ROWS_SQL = f"""
WITH u AS ({_DEDUP_HOLIDAY_SQL}),
ok AS (SELECT * FROM u WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT response_id, unnest(json_extract(body, '$[*]')) AS el FROM ok)
SELECT response_id,
  CAST(try_strptime(json_extract_string(el, '$.date'), '%Y-%m-%d') AS TIMESTAMP) AS date,
  json_extract_string(el, '$.localName') AS localName, json_extract_string(el, '$.name') AS name,
  json_extract_string(el, '$.countryCode') AS countryCode,
  TRY_CAST(json_extract_string(el, '$.fixed') AS BOOLEAN) AS fixed,
  TRY_CAST(json_extract_string(el, '$.global') AS BOOLEAN) AS global,
  CASE json_type(el, '$.types')
    WHEN 'ARRAY' THEN array_to_string(CAST(json_extract(el, '$.types') AS VARCHAR[]), ',')
    WHEN 'NULL' THEN NULL
    ELSE json_extract_string(el, '$.types') END AS types
FROM e
"""
