"""All dashboard views at once, for a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.operators import dashboard, forecast, latest


VIEW_NAMES = ("fleet_overview", "sync_health", "road_surface_mix", "financial_impact", "routing_advice",
              "alert_log", "temperature_timeline", "temperature_forecast", "latest_positions", "gps_ticker",
              "fleet_map")


def dashboard_views(telemetry: DataFrame, locations: DataFrame) -> dict[str, DataFrame]:
    """Every view the fleet dashboard shows, keyed by view name."""
    return {
        "fleet_overview": dashboard.fleet_overview(telemetry),
        "sync_health": dashboard.sync_health(telemetry),
        "road_surface_mix": dashboard.road_surface_mix(telemetry),
        "financial_impact": dashboard.financial_impact(telemetry),
        "routing_advice": dashboard.routing_advice(telemetry),
        "alert_log": dashboard.alert_log(telemetry),
        "temperature_timeline": dashboard.temperature_timeline(telemetry),
        "temperature_forecast": forecast.temperature_forecast(telemetry),
        "latest_positions": latest.latest_positions(locations),
        "gps_ticker": latest.gps_ticker(locations),
        "fleet_map": latest.fleet_map(locations, telemetry),
    }


def refresh_views(telemetry: DataFrame, locations: DataFrame, out_dir: str) -> DataFrame:
    """Recompute every view, replace its stored copy, and report (view, row_count) from what was stored."""
    for name, view in dashboard_views(telemetry, locations).items():
        view.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    return stored_view_counts(telemetry.sparkSession, out_dir)


def stored_view_counts(spark, out_dir: str) -> DataFrame:
    """(view, row_count) of every stored view under ``out_dir``."""
    report = None
    for name in VIEW_NAMES:
        counted = (spark.read.parquet(f"{out_dir.rstrip('/')}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("view"), "row_count"))
        report = counted if report is None else report.unionByName(counted)
    return report
