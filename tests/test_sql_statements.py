"""Each job against the SQL statement of its result on DuckDB, over the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from coldtrace.plans import bridge, edge, forecast, worker
from coldtrace.streaming.bridge import bridge_ingest_messages, bridge_location_feed
from coldtrace.streaming.ingest import ingest_staging_files
from tests.compare import assert_same_rows, duck_connect, duck_rows, spark_rows

ORDERED = {"alert_log"}




EDGE_CASES = [
    ("score_shock", edge.score_shock, edge.SCORE_SHOCK_SQL),
    ("classify_road", edge.classify_road, edge.CLASSIFY_ROAD_SQL),
    ("detect_spoilage", edge.detect_spoilage, edge.DETECT_SPOILAGE_SQL),
    ("motion_features", edge.motion_features, edge.MOTION_FEATURES_SQL),
    ("motion_state", edge.motion_state, edge.MOTION_STATE_SQL),
    ("frozen_cargo_risk", edge.frozen_cargo_risk, edge.FROZEN_CARGO_RISK_SQL),
    ("shock_latch", edge.shock_latch, edge.SHOCK_LATCH_SQL),
    ("reading_status", edge.reading_status, edge.READING_STATUS_SQL),
    ("throttle_readings", edge.throttle_readings, edge.THROTTLE_READINGS_SQL),
    ("edge_publish_readings", edge.edge_publish_readings, edge.EDGE_PUBLISH_READINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_edge_job_matches_its_sql(spark, data_root, folder, name, job, sql):
    tables = os.path.join(data_root, folder)
    actual = spark_rows(job(spark, tables))
    expected = duck_rows(duck_connect(tables), sql)
    assert_same_rows(actual, expected)


BRIDGE_CASES = [
    ("read_messages", bridge.read_messages, bridge.READ_MESSAGES_SQL),
    ("parse_messages", bridge.parse_messages, bridge.PARSE_MESSAGES_SQL),
    ("bridge_ingest_messages", bridge_ingest_messages, bridge.BRIDGE_INGEST_MESSAGES_SQL),
    ("extract_telemetry_lenient", bridge.extract_telemetry_lenient, bridge.EXTRACT_TELEMETRY_LENIENT_SQL),
    ("bridge_location_feed", bridge_location_feed, bridge.BRIDGE_LOCATION_FEED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", BRIDGE_CASES, ids=[c[0] for c in BRIDGE_CASES])
def test_bridge_job_matches_its_sql(spark, data_root, folder, name, job, sql):
    tables = os.path.join(data_root, folder)
    actual = spark_rows(job(spark, tables))
    expected = duck_rows(duck_connect(tables), sql)
    assert_same_rows(actual, expected)


def test_staging_quarantine_matches_its_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        actual = spark_rows(worker.read_staging_with_quarantine(spark, tables))
        expected = duck_rows(duck_connect(tables), worker.READ_STAGING_WITH_QUARANTINE_SQL)
        assert_same_rows(actual, expected)


def test_ingested_rows_match_their_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        stored = ingest_staging_files(spark, tables)
        assert stored.select("processed_at").distinct().count() == 1
        actual = spark_rows(stored.drop("processed_at"))
        expected = duck_rows(duck_connect(tables), worker.STAGED_ROWS_SQL)
        assert_same_rows(actual, expected)


FORECAST_CASES = [
    ("temperature_trend", forecast.temperature_trend, forecast.TEMPERATURE_TREND_SQL),
    ("device_temperature_trend", forecast.device_temperature_trend, forecast.DEVICE_TEMPERATURE_TREND_SQL),
    ("forecast_grid", forecast.forecast_grid, forecast.FORECAST_GRID_SQL),
    ("temperature_forecast", forecast.temperature_forecast, forecast.TEMPERATURE_FORECAST_SQL),
    ("device_breach_forecast", forecast.device_breach_forecast, forecast.DEVICE_BREACH_FORECAST_SQL),
    ("staging_rejects_summary", worker.staging_rejects_summary, worker.STAGING_REJECTS_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", FORECAST_CASES, ids=[c[0] for c in FORECAST_CASES])
def test_forecast_job_matches_its_sql(spark, data_root, folder, name, job, sql):
    tables = os.path.join(data_root, folder)
    actual = spark_rows(job(spark, tables))
    expected = duck_rows(duck_connect(tables), sql)
    # A crossing time divides by a nearly flat slope: allow a millisecond between engines.
    assert_same_rows(actual, expected, rel=1e-6, time_tol=1e-3)
