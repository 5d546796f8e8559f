"""Explicit schemas of every stored table and message envelope."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten positional columns of a staged CSV line, in file order.
STAGING_COLUMNS = [
    "device_id", "temp_c", "humidity",
    "ml_shock_prediction", "ml_road_surface", "ml_spoilage_risk",
    "latitude", "longitude", "timestamp", "ingested_at",
]

STAGING = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("ml_shock_prediction", T.StringType()),
    T.StructField("ml_road_surface", T.StringType()),
    T.StructField("ml_spoilage_risk", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("ingested_at", T.StringType()),
])

# The fact table: the staging columns plus the batch time.
TELEMETRY = T.StructType(STAGING.fields + [T.StructField("processed_at", T.StringType())])

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

STAGING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LOCATION_LOG = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

SAMPLES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("boot_no", T.IntegerType()),
    T.StructField("uptime_ms", T.LongType()),
    T.StructField("accel_x", T.DoubleType()),
    T.StructField("accel_y", T.DoubleType()),
    T.StructField("accel_z", T.DoubleType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# The typed row the bridge stages for each accepted message.
BRIDGE_ROW = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("is_shock", T.BooleanType()),
    T.StructField("road_surface", T.StringType()),
    T.StructField("is_spoil", T.BooleanType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# A row of the position log as the bridge writes it.
LOCATION_ROW = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("arrived_text", T.StringType()),
])

DEVICE_STATISTICS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("reading_count", T.LongType()),
    T.StructField("avg_temp", T.DoubleType()),
    T.StructField("temp_variance", T.DoubleType()),
    T.StructField("shock_events", T.LongType()),
    T.StructField("avg_latitude", T.DoubleType()),
    T.StructField("avg_longitude", T.DoubleType()),
    T.StructField("last_seen", T.StringType()),
])

SPOILAGE_RESULTS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("max_temp", T.DoubleType()),
    T.StructField("total_shocks", T.LongType()),
    T.StructField("spoilage_reason", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("financial_loss", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "telemetry": TELEMETRY,
    "messages": MESSAGES,
    "staging_lines": STAGING_LINES,
    "location_log": LOCATION_LOG,
    "samples": SAMPLES,
    "device_statistics": DEVICE_STATISTICS,
    "spoilage_results": SPOILAGE_RESULTS,
}
