"""Dashboard jobs over telemetry and the position log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrace.operators import cleaning, dashboard, latest
from coldtrace.operators.views import refresh_views
from coldtrace.session import new_run_dir
from coldtrace.sources.location import read_location_log as location_with_time
from coldtrace.sources.tables import read_table

SELECTED_TRUCK = "truck_01"

_TEMP = "CASE WHEN lower(temp_c::VARCHAR) LIKE '%nan' THEN NULL ELSE temp_c END"
_EXACT_SHOCK = "coalesce(ml_shock_prediction IN ('true', 'TRUE', '1'), false)"
_EXACT_SPOIL = "coalesce(ml_spoilage_risk IN ('true', 'TRUE', '1'), false)"
_LENIENT_SHOCK = "coalesce(contains(lower(ml_shock_prediction), 'true'), false)"
_LENIENT_SPOIL = "coalesce(contains(lower(ml_spoilage_risk), 'true'), false)"
_UTC_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"
_EVENT_TIME = "to_timestamp(\"timestamp\")"


def _utc(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{_UTC_RE}') "
            f"THEN try_cast(replace({c}, 'Z', '') || '+00:00' AS TIMESTAMPTZ) END")


_SYNC = f"(epoch_us({_utc('processed_at')}) - epoch_us({_utc('ingested_at')})) / 1e6"
# Position-log time: ASCII digits are epoch seconds, else an RFC 3339 instant.
_RFC3339_RE = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"
_LOC_TIME = (f"CASE WHEN regexp_full_match(\"timestamp\", '^[0-9]+$') THEN to_timestamp(try_cast(\"timestamp\" AS BIGINT)) "
             f"WHEN regexp_full_match(\"timestamp\", '{_RFC3339_RE}') THEN try_cast(upper(\"timestamp\") AS TIMESTAMPTZ) END")

CLEAN_FOR_MARTS_SQL = f"""
SELECT device_id, "timestamp", ingested_at, {_TEMP} AS temp_c,
       {_LENIENT_SHOCK} AS is_shock, {_LENIENT_SPOIL} AS is_spoil
FROM telemetry"""

CLEAN_FOR_DASHBOARD_SQL = f"""
SELECT device_id, "timestamp", {_EVENT_TIME} AS event_time, {_TEMP} AS temp_c,
       {_EXACT_SHOCK} AS is_shock, {_EXACT_SPOIL} AS is_spoil
FROM telemetry"""

SYNC_DELAY_SQL = f"""SELECT device_id, ingested_at, processed_at, {_SYNC} AS sync_delay FROM telemetry"""

ALERT_ROWS_SQL = f"""
SELECT device_id, {_EVENT_TIME} AS event_time, {_TEMP} AS temp_c, ml_road_surface, {_SYNC} AS sync_delay
FROM telemetry WHERE {_EXACT_SHOCK} OR {_EXACT_SPOIL}"""

ALERT_LOG_SQL = f"""
SELECT (row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, ingested_at ASC NULLS LAST,
                                    device_id ASC NULLS LAST, t ASC NULLS LAST))::INT AS row_no,
       device_id, {_EVENT_TIME} AS event_time, t AS temp_c, ml_road_surface, {_SYNC} AS sync_delay
FROM (SELECT *, {_TEMP} AS t FROM telemetry WHERE {_EXACT_SHOCK} OR {_EXACT_SPOIL})
ORDER BY row_no LIMIT 10"""

TEMPERATURE_TIMELINE_SQL = f"""
SELECT device_id, {_EVENT_TIME} AS event_time, {_TEMP} AS temp_c, 8.0::DOUBLE AS temp_limit FROM telemetry"""

TRUCK_DETAIL_SQL = f"""
SELECT device_id, {_EVENT_TIME} AS event_time, {_TEMP} AS temp_c, humidity, {_LENIENT_SHOCK} AS is_shock,
       ml_road_surface, latitude, longitude, ingested_at
FROM telemetry WHERE device_id = '{SELECTED_TRUCK}'"""

FLEET_OVERVIEW_SQL = f"""
SELECT (count(DISTINCT device_id) + CASE WHEN count(*) FILTER (WHERE device_id IS NULL) > 0 THEN 1 ELSE 0 END)::BIGINT AS active_trucks,
       count(*) FILTER (WHERE {_EXACT_SHOCK})::BIGINT AS total_shocks,
       count(*) FILTER (WHERE {_EXACT_SPOIL})::BIGINT AS spoilage_alerts
FROM telemetry"""

SYNC_HEALTH_SQL = f"""
WITH a AS (SELECT avg({_SYNC}) AS avg_delay FROM telemetry)
SELECT avg_delay, CASE WHEN avg_delay < 15 THEN '0-15' WHEN avg_delay >= 15 THEN '15-60' END AS band FROM a"""

ROAD_SURFACE_MIX_SQL = """
SELECT ml_road_surface, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM telemetry GROUP BY ml_road_surface"""

FINANCIAL_IMPACT_SQL = f"""
WITH a AS (SELECT count(*) FILTER (WHERE {_EXACT_SPOIL})::BIGINT AS total_spoilage FROM telemetry)
SELECT total_spoilage, total_spoilage * 50000.0::DOUBLE AS financial_loss,
       CASE WHEN total_spoilage > 0 THEN '🚨 ASSET SPOILAGE: -$' || format('{{:,}}', total_spoilage * 50000) || ' USD Revenue Loss.'
            ELSE '✅ Zero Thermal Losses.' END AS message
FROM a"""

ROUTING_ADVICE_SQL = f"""
WITH a AS (SELECT count(*) FILTER (WHERE {_EXACT_SHOCK})::BIGINT AS total_shocks FROM telemetry)
SELECT total_shocks, total_shocks > 10 AS reroute,
       CASE WHEN total_shocks > 10 THEN '⚠️ ROUTING AI: High Kinetic Degredation Detected! Re-routing trucks via Highway 4A.'
            ELSE '✅ Highway Logistics Nominal.' END AS message
FROM a"""

READ_LOCATION_LOG_SQL = f"""SELECT device_id, latitude, longitude, "timestamp", {_LOC_TIME} AS event_time FROM location_log"""

LATEST_POSITIONS_SQL = f"""
WITH l AS (SELECT *, {_LOC_TIME} AS tm FROM location_log),
m AS (SELECT device_id, max(tm) AS best FROM l WHERE tm IS NOT NULL GROUP BY device_id)
SELECT l.device_id, l.latitude, l.longitude, l."timestamp"
FROM l JOIN m ON l.device_id IS NOT DISTINCT FROM m.device_id AND l.tm = m.best"""

LATEST_READINGS_SQL = """
WITH m AS (SELECT device_id, max("timestamp") AS best FROM telemetry WHERE "timestamp" IS NOT NULL GROUP BY device_id)
SELECT t.device_id, t."timestamp", t.temp_c, t.ml_shock_prediction, t.ml_spoilage_risk, t.latitude, t.longitude,
       t.ingested_at
FROM telemetry t JOIN m ON t.device_id IS NOT DISTINCT FROM m.device_id AND t."timestamp" = m.best"""

FLEET_MAP_SQL = f"""
WITH lp AS ({LATEST_POSITIONS_SQL}),
lr AS ({LATEST_READINGS_SQL})
SELECT lp.device_id, lp.latitude, lp.longitude,
       CASE WHEN lr.device_id IS NULL THEN NULL
            WHEN coalesce(lr.ml_shock_prediction IN ('true', 'TRUE', '1'), false)
              OR coalesce(lr.ml_spoilage_risk IN ('true', 'TRUE', '1'), false) THEN 'red' ELSE 'green' END AS marker_color
FROM lp LEFT JOIN lr ON lp.device_id = lr.device_id"""

GPS_TICKER_SQL = f"""
WITH lp AS ({LATEST_POSITIONS_SQL})
SELECT device_id, CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                       THEN 'GPS: ' || printf('%.4f', latitude) || ' | ' || printf('%.4f', longitude) END AS ticker_text
FROM lp ORDER BY device_id"""


def _telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "telemetry")


def clean_for_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry as the per-truck tables see it: NaN-free temperature, lenient flags."""
    return cleaning.clean_for_marts(_telemetry(spark, tables_dir)).select(
        "device_id", "timestamp", "ingested_at", "temp_c", "is_shock", "is_spoil")


def clean_for_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry as the dashboard sees it: exact flags and device time as a timestamp."""
    return cleaning.clean_for_dashboard(_telemetry(spark, tables_dir)).select(
        "device_id", "timestamp", "event_time", "temp_c", "is_shock", "is_spoil")


def sync_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured ingest-to-process lag per row."""
    return cleaning.sync_delay(_telemetry(spark, tables_dir)).select(
        "device_id", "ingested_at", "processed_at", "sync_delay")


def alert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows carrying a shock or spoilage alert."""
    return dashboard.alert_rows(_telemetry(spark, tables_dir))


def alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest alerts across the fleet."""
    return dashboard.alert_log(_telemetry(spark, tables_dir))


def temperature_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature series per truck with the 8 C limit line."""
    return dashboard.temperature_timeline(_telemetry(spark, tables_dir))


def truck_detail(spark: SparkSession, tables_dir: str, device_id: str = SELECTED_TRUCK) -> DataFrame:
    """Full telemetry history of one selected truck."""
    return dashboard.truck_detail(_telemetry(spark, tables_dir), device_id)


def fleet_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trucks ever seen, shock readings and spoilage alerts."""
    return dashboard.fleet_overview(_telemetry(spark, tables_dir))


def sync_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sync lag and its gauge band."""
    return dashboard.sync_health(_telemetry(spark, tables_dir))


def road_surface_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and shares per road-surface label."""
    return dashboard.road_surface_mix(_telemetry(spark, tables_dir))


def financial_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss per spoilage-flagged reading and the dashboard message."""
    return dashboard.financial_impact(_telemetry(spark, tables_dir))


def routing_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-routing advice from fleet-wide shock readings."""
    return dashboard.routing_advice(_telemetry(spark, tables_dir))


def read_location_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position log with a comparable event time for both time forms."""
    return location_with_time(read_table(spark, tables_dir, "location_log"))


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each truck's latest position rows, ties and repeats kept."""
    return latest.latest_positions(read_table(spark, tables_dir, "location_log"))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each truck's latest telemetry rows by device time, ties kept."""
    return latest.latest_readings(_telemetry(spark, tables_dir))


def fleet_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map markers: latest position coloured by the latest reading's alerts."""
    return latest.fleet_map(read_table(spark, tables_dir, "location_log"), _telemetry(spark, tables_dir))


def gps_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker text of each truck's latest coordinates."""
    return latest.gps_ticker(read_table(spark, tables_dir, "location_log"))


def fleet_dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute every dashboard view from telemetry and the position log; (view, row_count) per stored view."""
    target = out_dir or new_run_dir(spark, "dashboard_refresh")
    return refresh_views(_telemetry(spark, tables_dir), read_table(spark, tables_dir, "location_log"), target)
