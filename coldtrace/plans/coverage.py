"""Jobs on when trucks were heard from, where they were, and what their accelerometers said."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrace.operators import bridge, coverage
from coldtrace.sources import messages as msg
from coldtrace.sources.tables import read_table

_ARRIVALS = r"""
SELECT device_id, ingested_at, temp_c, CASE WHEN regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
       THEN try_cast(regexp_replace(ingested_at, 'Z$', '') AS TIMESTAMP) END AS moment FROM telemetry"""

POSITION_AT_READING_SQL = rf"""
WITH t AS ({_ARRIVALS}),
p AS (SELECT DISTINCT ON (device_id, position_time) * FROM (
        SELECT device_id, try_cast(upper("timestamp") AS TIMESTAMPTZ)::TIMESTAMP AS position_time, latitude, longitude FROM location_log
        WHERE regexp_full_match("timestamp", '\d{{4}}-\d{{2}}-\d{{2}}[Tt]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?([Zz]|[+-]\d{{2}}:\d{{2}})')
          AND lower(latitude::VARCHAR) NOT LIKE '%nan' AND lower(longitude::VARCHAR) NOT LIKE '%nan' AND NOT (latitude = 0 AND longitude = 0))
      WHERE position_time IS NOT NULL ORDER BY device_id, position_time, latitude DESC, longitude DESC)
SELECT t.device_id, ingested_at, temp_c, position_time, latitude, longitude, (epoch_us(moment) - epoch_us(position_time)) / 1e6 AS age_s
FROM t ASOF LEFT JOIN p ON t.device_id = p.device_id AND t.moment >= p.position_time"""

TRUCK_AVAILABILITY_SQL = f"""
WITH h AS (SELECT DISTINCT device_id, moment::DATE AS day, hour(moment) AS hour FROM ({_ARRIVALS}) WHERE device_id IS NOT NULL AND moment IS NOT NULL),
e AS (SELECT device_id, unnest(generate_series(min(day), (SELECT max(day) FROM h), INTERVAL 1 DAY))::DATE AS day FROM h GROUP BY device_id)
SELECT e.device_id, e.day, count(h.hour)::INT AS covered_hours, (24 - count(h.hour))::INT AS silent_hours
FROM e LEFT JOIN h ON e.device_id = h.device_id AND e.day = h.day GROUP BY ALL"""

SILENT_TRUCKS_SQL = f"""
WITH m AS (SELECT DISTINCT device_id, moment FROM ({_ARRIVALS}) WHERE device_id IS NOT NULL AND moment IS NOT NULL),
n AS (SELECT *, lead(moment) OVER (PARTITION BY device_id ORDER BY moment) AS resumed_at FROM m)
SELECT device_id, moment AS silent_since, moment + INTERVAL 10 MINUTE AS alert_at, resumed_at FROM n
WHERE coalesce(resumed_at, (SELECT max(moment) FROM m)) > moment + INTERVAL 10 MINUTE"""


def position_at_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each truck was when a reading arrived, and how old that position was."""
    return coverage.position_at_reading(read_table(spark, tables_dir, "telemetry"), read_table(spark, tables_dir, "location_log"))


def truck_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with and without telemetry per truck and day, to find devices that drop out."""
    return coverage.availability(read_table(spark, tables_dir, "telemetry"))


def accelerometer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accelerometer readings of the truck page with the device model's state, confidence and reason."""
    return bridge.accelerometer_readings(msg.read_messages(read_table(spark, tables_dir, "messages")))
