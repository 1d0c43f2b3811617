"""Expected-result SQL per query, as DuckDB statements over the input tables registered as views by name.

Each statement is kept beside the code of its query; this module only gathers them under the query
names so the tests can run each one next to the Spark job and compare results.
"""

from __future__ import annotations

from skyledger.functions.sqltext import with_ctes
from skyledger.plans import build, dashboards
from skyledger.operators import insights, maintenance, marts, pivots, quality, raw, staging, star, topk
from skyledger.sources import fetch, ingest, landing
from skyledger.streaming import summary_stream, weather_stream

G = star.GOLD_CTES

INSIGHTS = [
    "city_coverage",
    "holiday_effect",
    "rain_verdict",
    "city_holiday_stats",
    "best_worst_holiday",
    "city_monthly_profile",
    "holiday_months",
    "city_yearly_profile",
    "hottest_wettest_year",
    "dataset_overview",
    "pooled_day_type_summary",
    "pooled_per_holiday",
    "seasonal_control",
    "pooled_rain_probability",
    "pooled_yearly_trend",
    "weekend_vs_weekday_holidays",
    "extreme_temperature_days",
    "yearly_holiday_effect",
]
RAW = [
    "raw_flat_fact",
    "raw_timeline",
    "raw_holiday_days",
    "raw_summary",
    "raw_per_holiday",
    "raw_yearly",
    "raw_monthly",
    "raw_rain_probability",
    "raw_wettest_holidays",
]
PIVOTS = [
    "pivot_temp_by_day_type",
    "pivot_rain_by_day_type",
    "pivot_yearly_temp_by_city",
    "pivot_yearly_precip_by_city",
    "pivot_monthly_by_day_type",
    "pivot_monthly_by_city_day_type",
    "yearly_by_city",
    "monthly_by_city",
]
QUALITY = ["check_not_null", "check_unique", "check_relationships", "city_day_grain_check", "holiday_variant_report"]
MAINTENANCE = ["latest_weather_readings", "retention_archive", "source_freshness", "load_corrections"]
TOPK = ["wettest_holidays", "hottest_dry_holidays", "wettest_holidays_per_city", "hottest_dry_holidays_per_city"]


def statements() -> dict[str, str]:
    """Query name to the DuckDB statement that states its result."""
    out = {
        "stg_weather": staging.STG_WEATHER_SQL,
        "stg_holidays": staging.STG_HOLIDAYS_SQL,
        "holiday_enrichment": with_ctes(G, "SELECT * FROM silver"),
        "dim_date": with_ctes(G, "SELECT * FROM dim_date"),
        "dim_location": with_ctes(G, "SELECT * FROM dim_location"),
        "dim_holiday": with_ctes(G, "SELECT * FROM dim_holiday"),
        "fact_daily_weather": with_ctes(G, "SELECT * FROM fact"),
        "star_join": with_ctes(G, star.STAR_JOIN_SQL),
        "holiday_month_filter": with_ctes(G, star.HOLIDAY_MONTH_FILTER_SQL),
        "city_timeline": with_ctes(G, star.CITY_TIMELINE_SQL),
    }
    for name in marts.MARTS:
        out[name] = with_ctes(G, getattr(marts, f"{name.upper()}_SQL"))
    for name in INSIGHTS:
        out[name] = with_ctes(G, getattr(insights, f"{name.upper()}_SQL"))
    for name in TOPK:
        out[name] = with_ctes(G, getattr(topk, f"{name.upper()}_SQL"))
    for name in RAW:
        out[name] = getattr(raw, f"{name.upper()}_SQL")
    marts_ctes = [*G, *[(name, getattr(marts, f"{name.upper()}_SQL")) for name in marts.MARTS]]
    for name in PIVOTS:
        out[name] = with_ctes(marts_ctes, getattr(pivots, f"{name.upper()}_SQL"))
    for name in QUALITY:
        out[name] = with_ctes(G, getattr(quality, f"{name.upper()}_SQL"))
    for name in MAINTENANCE:
        out[name] = getattr(maintenance, f"{name.upper()}_SQL")
    out["request_outcomes"] = landing.REQUEST_OUTCOMES_SQL
    out["weather_payload_audit"] = landing.WEATHER_PAYLOAD_AUDIT_SQL
    out["weather_payload_rows"] = landing.WEATHER_PAYLOAD_ROWS_SQL
    out["holiday_payload_rows"] = landing.HOLIDAY_PAYLOAD_ROWS_SQL
    out["fetch_and_land"] = fetch.FETCH_AND_LAND_SQL
    out["ingest_chosen_fields"] = ingest.INGEST_CHOSEN_FIELDS_SQL
    out["publish_city_dashboards"] = with_ctes(marts_ctes, dashboards.PUBLISH_CITY_DASHBOARDS_SQL)
    out["ingest_request_plan"] = ingest.INGEST_REQUEST_PLAN_SQL
    out["stream_weather_landing"] = weather_stream.STREAM_WEATHER_LANDING_SQL
    out["stream_weather_summary"] = summary_stream.STREAM_WEATHER_SUMMARY_SQL
    out["layer_row_counts"] = with_ctes(marts_ctes, build.LAYER_ROW_COUNTS_SQL)
    out["run_quality_tests"] = with_ctes(marts_ctes, quality.QUALITY_REPORT_SQL)
    out["holiday_ranking"] = with_ctes(
        [*G, ("mart_per_holiday", marts.MART_PER_HOLIDAY_SQL)], topk.HOLIDAY_RANKING_SQL
    )
    return out
