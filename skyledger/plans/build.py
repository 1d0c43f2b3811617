"""The whole bronze-to-gold build into a table store, and the layer audit.

The build computes each layer once: silver from bronze, the dimensions and the fact from silver, the marts from
the fact as written. Written tables cut the lineage, so a lost executor recomputes at most one stage of the build.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyledger.operators import marts, rollups, star
from skyledger.plans.warehouse import Warehouse
from skyledger.session import materialize
from skyledger.sources.table_store import TableStore

# Table names of a build, in the order they are written.
SILVER_TABLE = "silver_weather_holidays"
DIMENSIONS = ["dim_date", "dim_location", "dim_holiday"]
FACT_TABLE = star.FACT_TABLE


def read_fact(store: TableStore) -> DataFrame:
    """The fact as written (partitioned by year), with its declared column order and types."""
    fact = store.read(FACT_TABLE)
    return fact.withColumn("year", F.col("year").cast(LongType())).select(*star.FACT_COLUMNS)


def build_warehouse(wh: Warehouse, store: TableStore) -> DataFrame:
    """Build all 13 relations from the bronze tables of `wh` into `store`; returns the fact as written.

    The two staging relations are exposed as temporary views (`stg_weather`, `stg_holidays`); the silver
    table, three dimensions, the fact (partitioned by year) and six marts are written as tables, each
    replaced atomically.
    """
    wh.stg_weather.createOrReplaceTempView("stg_weather")
    wh.stg_holidays.createOrReplaceTempView("stg_holidays")

    # The marts are computed from the fact as written.
    store.write(SILVER_TABLE, wh.silver)
    store.write("dim_date", wh.dim_date)
    store.write("dim_location", wh.dim_location)
    store.write("dim_holiday", wh.dim_holiday)
    fact = write_fact(wh, store)
    totals = materialize(rollups.monthly_totals(fact))
    for name, build in marts.MARTS.items():
        by_total = rollups.MARTS_FROM_TOTALS.get(name)
        store.write(name, by_total(totals) if by_total else build(fact))
    return fact


def write_fact(wh: Warehouse, store: TableStore) -> DataFrame:
    """Write the fact, partitioned by year, and read it back."""
    store.write(FACT_TABLE, wh.numbered_fact, partition_by=["year"])
    return read_fact(store)


def layer_row_counts(wh: Warehouse) -> DataFrame:
    """Row count of every relation in each layer: bronze and raw inputs, silver and gold (17 rows)."""
    relations = [
        ("bronze", "weather", wh.weather),
        ("bronze", "holidays", wh.holidays),
        ("raw", "weather", wh.weather),
        ("raw", "holidays", wh.holidays),
    ]
    built = wh.relations()
    for name in ["stg_weather", "stg_holidays", SILVER_TABLE]:
        relations.append(("silver", name, built[name]))
    for name in [*DIMENSIONS, FACT_TABLE, *marts.MARTS]:
        relations.append(("gold", name, built[name]))
    counts = [
        df.agg(F.count(F.lit(1)).cast(LongType()).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count"
        )
        for layer, table, df in relations
    ]
    return reduce(DataFrame.unionByName, counts)


# Row counts of every layer, over the gold and mart expressions of the expected-result SQL.
LAYER_ROW_COUNTS_SQL = """
SELECT 'bronze' AS layer, 'weather' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM weather_obs
UNION ALL SELECT 'bronze', 'holidays', count(*) FROM holiday_obs
UNION ALL SELECT 'raw', 'weather', count(*) FROM weather_obs
UNION ALL SELECT 'raw', 'holidays', count(*) FROM holiday_obs
UNION ALL SELECT 'silver', 'stg_weather', count(*) FROM stg_weather
UNION ALL SELECT 'silver', 'stg_holidays', count(*) FROM stg_holidays
UNION ALL SELECT 'silver', 'silver_weather_holidays', count(*) FROM silver
UNION ALL SELECT 'gold', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'gold', 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'gold', 'dim_holiday', count(*) FROM dim_holiday
UNION ALL SELECT 'gold', 'fact_daily_weather', count(*) FROM fact
UNION ALL SELECT 'gold', 'mart_weather_summary', count(*) FROM mart_weather_summary
UNION ALL SELECT 'gold', 'mart_per_holiday', count(*) FROM mart_per_holiday
UNION ALL SELECT 'gold', 'mart_yearly_climate_trends', count(*) FROM mart_yearly_climate_trends
UNION ALL SELECT 'gold', 'mart_monthly_seasonality', count(*) FROM mart_monthly_seasonality
UNION ALL SELECT 'gold', 'mart_rain_probability', count(*) FROM mart_rain_probability
UNION ALL SELECT 'gold', 'mart_extreme_weather_events', count(*) FROM mart_extreme_weather_events
"""
