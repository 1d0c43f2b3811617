"""Incremental load of landed weather responses into a keyed daily table with Structured Streaming.

Landed response files are read as a file stream; each micro-batch is applied with `foreachBatch`:

1. Every response gets a fingerprint of all its columns except the id. A registry table keeps, for each batch
   and fingerprint, the lowest response id seen, so a response landed twice counts once under its lowest id,
   whichever copy arrives first.
2. Invalid responses (by the payload audit) go to a quarantine folder, one sub-folder per batch.
3. Valid responses are flattened to daily rows keyed by (trimmed city, upper-cased trimmed country, day).
4. The months of the daily table that the batch touches are replaced by the merge of their rows and the
   batch's rows. Per key, the readings with the latest fetch time stay. Other months are not read or written.
5. Readers get one row per key. Of readings fetched at the same time, the one of the highest response id counts;
   this is decided on reading, because a later copy can still lower an id.

The result depends only on the set of responses seen, not on their arrival order or batching, so a
late response never overwrites a newer one and a replayed batch changes nothing. Progress lives in the
stream's checkpoint, and each table version is committed atomically, so a restart resumes without loss
or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampNTZType

from skyledger.functions.text import country, trim_spaces
from skyledger.sources import landing as landed
from skyledger.sources.schemas import WEATHER_LANDING, WEATHER_MEASURES
from skyledger.sources.table_store import PartitionedTable, TableStore

REGISTRY = "response_registry"
DAILY = "weather_daily"
QUARANTINE = "quarantine"

DAILY_COLUMNS = ["date_key", "city", "country_code", *WEATHER_MEASURES, "fetched_at", "loaded_from"]

# Stored daily rows: the reading and the fingerprint of the response it came from.
DAILY_ROW_SCHEMA = StructType(
    [
        StructField("date_key", DateType(), True),
        StructField("city", StringType(), True),
        StructField("country_code", StringType(), True),
        *[StructField(m, DoubleType(), True) for m in WEATHER_MEASURES],
        StructField("fetched_at", TimestampNTZType(), True),
        StructField("_fp", StringType(), True),
    ]
)


def _fingerprint(landing: DataFrame) -> DataFrame:
    others = [c for c in landing.columns if c not in ("response_id", "body")]
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in others]
    parts.append(F.coalesce(F.sha2(F.col("body"), 256), F.lit("\u0000")))
    return landing.withColumn("_fp", F.sha2(F.concat_ws("\u0001", *parts), 256))


def _daily_rows(fingerprinted: DataFrame) -> DataFrame:
    """Flatten the valid responses (with `_fp` and `fetched_at`) to keyed daily rows."""
    return landed.weather_payload_rows(fingerprinted, ["_fp", "fetched_at"]).where(F.col("time").isNotNull()).select(
        F.to_date("time").alias("date_key"),
        trim_spaces("city").alias("city"),
        country("country_code").alias("country_code"),
        *WEATHER_MEASURES,
        "fetched_at",
        "_fp",
    )


def _last_fetched(rows: DataFrame) -> DataFrame:
    """Per key, all different readings with the latest fetch time."""
    latest = F.max("fetched_at").over(Window.partitionBy("date_key", "city", "country_code"))
    return rows.withColumn("_latest", latest).where("fetched_at = _latest").drop("_latest").distinct()


def _registry(store: TableStore) -> PartitionedTable:
    """Fingerprints with their lowest response id, one part for each batch; a replayed batch replaces its own."""
    return PartitionedTable(store, REGISTRY, "_batch")


def daily_store(store: TableStore) -> PartitionedTable:
    """The keyed daily table, split by calendar month of the day: a key's rows always share a month."""
    return PartitionedTable(store, DAILY, "_month")


def apply_batch(store: TableStore, batch: DataFrame, batch_id: int) -> list[str]:
    """Apply one micro-batch of landed responses to the registry, quarantine and daily table.

    Only the months the batch touches are read and rewritten, so a small late batch costs little however
    large the table has grown. Returns these months.
    """
    # A batch often is one file of few but long responses. Spread out, they are parsed side by side.
    spread = batch.repartition(batch.sparkSession.sparkContext.defaultParallelism, "response_id")
    fp = _fingerprint(spread).persist()
    try:
        seen = fp.groupBy("_fp").agg(F.min("response_id").alias("first_id"))
        _registry(store).write(seen.withColumn("_batch", F.lit(batch_id)), [str(batch_id)])

        quarantine = landed.weather_quarantine(fp).drop("body", "_fp")
        quarantine.write.mode("overwrite").parquet(f"{store.table_dir(QUARANTINE)}/batch_id={batch_id}")

        rows = _daily_rows(fp).persist()
        month = F.date_format("date_key", "yyyy-MM")
        # The calendar months of one batch: a few hundred values at most, whatever the data size.
        touched = [r[0] for r in rows.select(month).distinct().collect()]
        if touched:
            daily = daily_store(store)
            current = daily.read(rows.schema, touched)
            merged = _last_fetched(current.unionByName(rows)).withColumn("_month", month)
            daily.write(merged.hint("rebalance", "_month"), touched)  # few files for each month
        rows.unpersist()
        return touched
    finally:
        fp.unpersist()


def daily_table(store: TableStore, months: list[str] | None = None) -> DataFrame:
    """The keyed daily table with `loaded_from`, the lowest id of the response each reading came from.

    With `months` ('2026-01', ...), only their days are read.
    """
    ids = _registry(store).read("_fp string, first_id long").groupBy("_fp").agg(F.min("first_id").alias("loaded_from"))
    best = F.max(F.struct("loaded_from", "fetched_at", *WEATHER_MEASURES)).alias("b")
    rows = daily_store(store).read(DAILY_ROW_SCHEMA, months).join(ids, "_fp")
    return rows.groupBy("date_key", "city", "country_code").agg(best).select("date_key", "city", "country_code", "b.*").select(
        *DAILY_COLUMNS
    )


def start_weather_stream(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint_dir: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from landed Parquet files in `landing_dir` into the tables under `table_root`."""
    reader = spark.readStream.schema(WEATHER_LANDING).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = reader.parquet(landing_dir)
    store = TableStore(spark, table_root)
    writer = (
        source.writeStream.foreachBatch(lambda df, batch_id: apply_batch(store, df, batch_id))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_weather_stream(spark: SparkSession, landing_dir: str, table_root: str, checkpoint_dir: str, **kw) -> DataFrame:
    """Process everything landed so far, stop, and return the daily table."""
    query = start_weather_stream(spark, landing_dir, table_root, checkpoint_dir, available_now=True, **kw)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return daily_table(TableStore(spark, table_root))


# The final daily table a stream over all landed responses produces.
STREAM_WEATHER_LANDING_SQL = f"""
WITH rows AS ({landed.WEATHER_PAYLOAD_ROWS_SQL}),
keyed AS (
  SELECT CAST(r.time AS DATE) AS date_key,
    regexp_replace(r.city, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g') AS city,
    upper(regexp_replace(r.country_code, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g')) AS country_code,
    r.temperature_2m_max, r.temperature_2m_min, r.precipitation_sum, l.fetched_at, r.response_id AS loaded_from
  FROM rows r JOIN weather_landing l ON r.response_id = l.response_id
  WHERE r.time IS NOT NULL
)
SELECT * FROM keyed
QUALIFY row_number() OVER (PARTITION BY date_key, city, country_code ORDER BY fetched_at DESC, loaded_from DESC) = 1
"""
