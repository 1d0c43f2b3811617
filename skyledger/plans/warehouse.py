"""The bronze-to-gold build as one lazily composed set of DataFrames.

`Warehouse` holds the two bronze inputs and derives every silver and gold relation from them on first
use. Each relation is built once per object. Catalyst plans each report together with the layers it
reads, so filters and column pruning reach the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import marts, rollups, staging, star
from skyledger.session import drops, materialize
from skyledger.sources.bronze import input_signature, read_holidays, read_weather

BRONZE_TABLES = ("weather_obs", "holiday_obs")

# The most recently used warehouse, by (session, source folder, input signature).
_BUILT: dict[tuple, "Warehouse"] = {}


class Warehouse:
    """Silver and gold relations derived from a bronze weather table and a bronze holiday table.

    Silver and the fact are written to the session's checkpoint folder when first used, so every report over one
    `Warehouse` reads the built fact instead of rebuilding it from bronze, as reports read the gold tables of a
    built warehouse.
    """

    def __init__(self, weather: DataFrame, holidays: DataFrame):
        self.weather = weather
        self.holidays = holidays

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """The warehouse over weather_obs and holiday_obs in a folder of Parquet tables.

        Within one session the same object is returned while the two input tables are unchanged (same
        sizes and modification times), so its built fact is shared by all reports over that folder.
        """
        key = (id(spark), drops(), source_dir.rstrip("/"), input_signature(spark, source_dir, list(BRONZE_TABLES)))
        wh = _BUILT.get(key)
        if wh is None:
            wh = cls(read_weather(spark, source_dir), read_holidays(spark, source_dir))
            _BUILT.clear()
            _BUILT[key] = wh
        return wh

    @property
    def spark(self) -> SparkSession:
        return self.weather.sparkSession

    @cached_property
    def stg_weather(self) -> DataFrame:
        return staging.stg_weather(self.weather)

    @cached_property
    def stg_holidays(self) -> DataFrame:
        return staging.stg_holidays(self.holidays)

    @cached_property
    def silver(self) -> DataFrame:
        """The silver table, written when first used: the fact, the quality report and the layer
        audit all read it, and a written copy cuts the lineage back to bronze."""
        silver = star.holiday_enrichment(self.stg_weather, self.stg_holidays)
        return materialize(silver)

    @cached_property
    def weather_keys(self) -> DataFrame:
        """Day and location of each cleaned weather row; the dimensions need no whole-row dedup."""
        return staging.stg_weather_keys(self.weather)

    # The dimensions are written when first used. Their plans let them look as large as the weather table or larger,
    # and joins would shuffle and sort the whole fact to meet a few thousand rows; written ones are broadcast.
    @cached_property
    def dim_date(self) -> DataFrame:
        return materialize(star.dim_date(self.weather_keys))

    @cached_property
    def dim_location(self) -> DataFrame:
        return materialize(star.dim_location(self.weather_keys))

    @cached_property
    def dim_holiday(self) -> DataFrame:
        return materialize(star.dim_holiday(self.stg_holidays))

    @cached_property
    def numbered_fact(self) -> DataFrame:
        """The fact over the rows that were written to number it; a build writes its table straight from here."""
        return star.fact_daily_weather(self.silver, self.dim_location, self.dim_holiday)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact, written when first used, so reports read it instead of rebuilding it from bronze."""
        return materialize(self.numbered_fact)

    @cached_property
    def totals(self) -> DataFrame:
        """Totals by location and month, from which five of the marts follow without another scan of the fact."""
        return materialize(rollups.monthly_totals(self.fact))

    def mart(self, name: str) -> DataFrame:
        """One of the six marts by name, e.g. 'mart_weather_summary'."""
        if name in rollups.MARTS_FROM_TOTALS:
            return rollups.MARTS_FROM_TOTALS[name](self.totals)
        return marts.MARTS[name](self.fact)

    def relations(self) -> dict[str, DataFrame]:
        """The 13 relations of a build, by table name."""
        out = {
            "stg_weather": self.stg_weather,
            "stg_holidays": self.stg_holidays,
            "silver_weather_holidays": self.silver,
            "dim_date": self.dim_date,
            "dim_location": self.dim_location,
            "dim_holiday": self.dim_holiday,
            "fact_daily_weather": self.fact,
        }
        for name in marts.MARTS:
            out[name] = self.mart(name)
        return out
