"""Explicit schemas of every input, so no job ever infers a schema from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LINEAGE = [
    ("_source_system", StringType()),
    ("_batch_id", StringType()),
    ("_ingested_at", TimestampNTZType()),
]

# Weather measures kept from the daily feed, in bronze column order.
WEATHER_MEASURES = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum"]

BRONZE_WEATHER = _s(
    ("time", TimestampNTZType()),
    ("temperature_2m_max", DoubleType()),
    ("temperature_2m_min", DoubleType()),
    ("precipitation_sum", DoubleType()),
    ("city", StringType()),
    ("country_code", StringType()),
    *LINEAGE,
)

BRONZE_HOLIDAYS = _s(
    ("date", TimestampNTZType()),
    ("localName", StringType()),
    ("name", StringType()),
    ("countryCode", StringType()),
    ("fixed", BooleanType()),
    ("global", BooleanType()),
    ("types", StringType()),
    *LINEAGE,
)

LOCATIONS = _s(
    ("city", StringType()),
    ("country_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

WEATHER_LANDING = _s(
    ("response_id", LongType()),
    ("request_id", LongType()),
    ("attempt", IntegerType()),
    ("city", StringType()),
    ("country_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("start_date", StringType()),
    ("end_date", StringType()),
    ("http_status", IntegerType()),
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)

HOLIDAY_LANDING = _s(
    ("response_id", LongType()),
    ("country_code", StringType()),
    ("year", IntegerType()),
    ("http_status", IntegerType()),
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)

# One element of a holiday calendar response. `types` is read as raw JSON text because it may be a
# list, a bare string or null.
HOLIDAY_ELEMENT = _s(
    ("date", StringType()),
    ("localName", StringType()),
    ("name", StringType()),
    ("countryCode", StringType()),
    ("fixed", BooleanType()),
    ("global", BooleanType()),
    ("types", StringType()),
)

TABLE_SCHEMAS = {
    "weather_obs": BRONZE_WEATHER,
    "holiday_obs": BRONZE_HOLIDAYS,
    "locations": LOCATIONS,
    "weather_landing": WEATHER_LANDING,
    "holiday_landing": HOLIDAY_LANDING,
}
