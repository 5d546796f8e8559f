"""Bridge jobs over landed messages: selection, strict decoding, typed staging rows, positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrace.functions.text import TELEMETRY_TOPIC_PREFIX
from coldtrace.functions.time import utc_micros_text
from coldtrace.operators import bridge
from coldtrace.sources import messages as msg
from coldtrace.sources.tables import read_table

# Strictly valid JSON in DuckDB: its reader also takes bare NaN / Infinity, which RFC 8259 does not.
_VALID = "json_valid(payload) AND NOT regexp_full_match(trim(payload), '-?(NaN|Infinity)')"
_T = "json_type(payload, '$.{0}')"
_NUM = "CASE WHEN " + _T + " IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (payload->>'$.{0}')::DOUBLE ELSE 0.0 END"
_STR = "CASE WHEN " + _T + " = 'VARCHAR' THEN payload->>'$.{0}' END"
_BOOL = "CASE WHEN " + _T + " = 'BOOLEAN' THEN (payload->>'$.{0}')::BOOLEAN END"
_FLAG_TEXT = ("CASE WHEN " + _T + " = 'BOOLEAN' THEN (payload->>'$.{0}')::BOOLEAN "
              "WHEN " + _T + " = 'VARCHAR' AND payload->>'$.{0}' IN ('true', 'false') THEN payload->>'$.{0}' = 'true' END")
_TS = "coalesce(CASE WHEN " + _T.format("timestamp") + " IN ('BIGINT', 'UBIGINT') THEN try_cast(payload->>'$.timestamp' AS BIGINT) END, 0)"

_SELECTED = f"SELECT * FROM messages WHERE starts_with(topic, '{TELEMETRY_TOPIC_PREFIX}') AND {_VALID}"

READ_MESSAGES_SQL = f"SELECT topic, payload, arrived_at FROM messages WHERE starts_with(topic, '{TELEMETRY_TOPIC_PREFIX}')"

PARSE_MESSAGES_SQL = f"SELECT topic, payload, arrived_at, json_type(payload) = 'OBJECT' AS is_object FROM messages WHERE {_VALID}"

BRIDGE_INGEST_MESSAGES_SQL = f"""
SELECT coalesce({_STR.format('device_id')}, 'unknown') AS device_id,
       {_NUM.format('temp_c')} AS temp_c,
       {_NUM.format('humidity')} AS humidity,
       coalesce({_BOOL.format('is_shock')}, false) AS is_shock,
       coalesce({_STR.format('road_surface')}, 'Smooth') AS road_surface,
       coalesce({_BOOL.format('is_spoil')}, false) AS is_spoil,
       {_NUM.format('latitude')} AS latitude,
       {_NUM.format('longitude')} AS longitude,
       {_TS} AS "timestamp",
       arrived_at AS ingested_at
FROM ({_SELECTED})"""

EXTRACT_TELEMETRY_LENIENT_SQL = f"""
SELECT coalesce({_STR.format('device_id')}, 'unknown') AS device_id,
       {_NUM.format('temp_c')} AS temp_c,
       {_NUM.format('humidity')} AS humidity,
       coalesce({_BOOL.format('is_shock')}, {_FLAG_TEXT.format('ml_shock_prediction')}, false) AS is_shock,
       coalesce({_STR.format('road_surface')}, {_STR.format('ml_road_surface')}, 'Smooth') AS road_surface,
       coalesce({_BOOL.format('is_spoil')}, {_FLAG_TEXT.format('ml_spoilage_risk')}, false) AS is_spoil,
       {_NUM.format('latitude')} AS latitude,
       {_NUM.format('longitude')} AS longitude,
       {_TS} AS "timestamp",
       arrived_at AS ingested_at
FROM ({_SELECTED})"""

BRIDGE_LOCATION_FEED_SQL = f"""
SELECT coalesce({_STR.format('device_id')}, 'unknown') AS device_id,
       {_NUM.format('latitude')} AS latitude,
       {_NUM.format('longitude')} AS longitude,
       strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS arrived_text
FROM ({_SELECTED})"""


def bridge_rows(messages: DataFrame, topic_prefix: str = TELEMETRY_TOPIC_PREFIX,
                dialect: str = "bridge") -> DataFrame:
    """Selected, strictly decoded messages as typed staging rows."""
    return bridge.extract_telemetry(msg.parse_messages(msg.read_messages(messages, topic_prefix)), dialect)


def locations_from_rows(rows: DataFrame) -> DataFrame:
    """The position row of each staging row: same device and coordinate rules, arrival time as text."""
    return rows.select("device_id", "latitude", "longitude", utc_micros_text("ingested_at").alias("arrived_text"))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages under the fleet telemetry topic prefix, unchanged."""
    return msg.read_messages(read_table(spark, tables_dir, "messages"))


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload is exactly one JSON value, with is_object."""
    return msg.parse_messages(read_table(spark, tables_dir, "messages")).select(
        "topic", "payload", "arrived_at", "is_object")


def extract_telemetry_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings in every producer dialect, also accepting the ml_* flag keys."""
    return bridge_rows(read_table(spark, tables_dir, "messages"), dialect="lenient")
