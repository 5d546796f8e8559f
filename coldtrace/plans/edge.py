"""Device-side jobs over raw samples: scoring, motion state, latch, throttle and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from coldtrace.functions import device_topic, nan_to_null, round_half_away, uptime_to_epoch
from coldtrace.operators import scoring, sequences
from coldtrace.session import new_run_dir
from coldtrace.sources.tables import read_table

_ID = ["device_id", "boot_no", "uptime_ms"]

# Shipped trees written out in SQL, as an independent statement of the device models.
_SHOCK_P1 = """CASE WHEN accel_z <= 16.13599729537964 THEN
     CASE WHEN accel_z <= 2.6046788692474365 THEN
          CASE WHEN accel_x <= 17.2159423828125 THEN 0.7142857142857143 ELSE 1.0 END
     ELSE 0.0 END
  ELSE 1.0 END"""
_ROAD_LEAF = """CASE WHEN accel_x <= -0.4770527631044388 THEN
    CASE WHEN accel_x <= -2.7918328046798706 THEN
         CASE WHEN accel_x <= -3.385274648666382 THEN [0.0, 0.05785123966942149, 0.9421487603305785]
              ELSE [0.0, 0.3125, 0.6875] END
    ELSE CASE WHEN accel_z <= 5.347089529037476 THEN [0.0, 0.1590909090909091, 0.8409090909090909]
              ELSE [0.01728395061728395, 0.7580246913580246, 0.22469135802469137] END END
  ELSE
    CASE WHEN accel_x <= 0.443628191947937 THEN
         CASE WHEN accel_y <= 0.6234141290187836 THEN [0.8995098039215687, 0.08026960784313726, 0.02022058823529412]
              ELSE [0.016666666666666666, 0.725, 0.25833333333333336] END
    ELSE CASE WHEN accel_x <= 3.5448191165924072 THEN [0.026119402985074626, 0.6585820895522388, 0.31529850746268656]
              ELSE [0.0, 0.10638297872340426, 0.8936170212765957] END END
  END"""
_CAL = "CASE WHEN temp_c > 23.5 AND temp_c < 24.5 THEN 5.0 ELSE temp_c END"
_SPOIL = (f"NOT coalesce(({_CAL}) > 2.0002716779708862 AND ({_CAL}) <= 8.00121283531189 "
          f"AND humidity <= 75.0494270324707, false)")

SCORE_SHOCK_SQL = f"""
SELECT device_id, boot_no, uptime_ms, 1.0 - p AS p_calm, p AS p_shock, p > 0.85 AS is_shock
FROM (SELECT *, {_SHOCK_P1} AS p FROM samples)"""

CLASSIFY_ROAD_SQL = f"""
SELECT device_id, boot_no, uptime_ms, p[1] AS p_smooth, p[2] AS p_bumpy, p[3] AS p_severe,
       CASE WHEN p[2] > p[1] AND p[2] > p[3] THEN 'Bumpy' WHEN p[3] > p[1] THEN 'Severe' ELSE 'Smooth' END AS road_surface
FROM (SELECT *, {_ROAD_LEAF} AS p FROM samples)"""

DETECT_SPOILAGE_SQL = f"""
SELECT device_id, boot_no, uptime_ms, temp_c, {_CAL} AS cal_temp, {_SPOIL} AS is_spoil FROM samples"""

MOTION_FEATURES_SQL = """
SELECT device_id, boot_no, uptime_ms,
       sqrt(accel_x * accel_x + accel_y * accel_y + accel_z * accel_z) AS net_accel,
       abs(accel_z - 9.8) AS vertical_g,
       sqrt(accel_x * accel_x + accel_y * accel_y) AS lateral_g
FROM samples"""

MOTION_STATE_SQL = f"""
WITH f AS ({MOTION_FEATURES_SQL}),
s AS (SELECT *, CASE WHEN net_accel < 10.3 AND vertical_g < 0.3 THEN 0
                     WHEN vertical_g > 10.0 OR net_accel > 20.0 THEN 3
                     WHEN vertical_g > 2.0 OR lateral_g > 1.5 THEN 2 ELSE 1 END AS st FROM f)
SELECT device_id, boot_no, uptime_ms, st::INT AS ml_state,
       ['STATIC', 'DRIVING', 'VIBRATION', 'SHOCK'][st + 1] AS ml_label,
       ['Truck Parked', 'Normal Motion', 'Road Bumps', 'Critical Impact'][st + 1] AS ml_reason,
       st = 3 AS shock_event
FROM s"""

FROZEN_CARGO_RISK_SQL = """
SELECT device_id, boot_no, uptime_ms, temp_c, coalesce(temp_c > -15.0 AND lower(temp_c::VARCHAR) NOT LIKE '%nan', false) AS frozen_risk
FROM samples"""

SHOCK_LATCH_SQL = f"""
WITH e AS (SELECT device_id, boot_no, uptime_ms, ({_SHOCK_P1}) > 0.85 AS is_shock FROM samples),
v AS (SELECT *, CASE WHEN is_shock THEN true WHEN uptime_ms % 5000 < 100 THEN false END AS ev FROM e)
SELECT device_id, boot_no, uptime_ms, is_shock,
       coalesce(last_value(ev IGNORE NULLS) OVER (PARTITION BY device_id, boot_no ORDER BY uptime_ms
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false) AS latched
FROM v"""

READING_STATUS_SQL = f"""
WITH e AS (SELECT *, ({_SHOCK_P1}) > 0.85 AS is_shock, {_SPOIL} AS is_spoil FROM samples),
v AS (SELECT *, CASE WHEN is_shock THEN true WHEN uptime_ms % 5000 < 100 THEN false END AS ev FROM e),
l AS (SELECT *, coalesce(last_value(ev IGNORE NULLS) OVER (PARTITION BY device_id, boot_no ORDER BY uptime_ms
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false) AS latched FROM v)
SELECT device_id, boot_no, uptime_ms,
       CASE WHEN latched THEN 'SHOCK' WHEN is_spoil THEN 'SPOIL' ELSE 'OK' END AS status
FROM l"""

# Greedy throttle as a recursive walk: from the last published sample, the next
# one is the first sample at least 10 s later (the walk starts at uptime 0).
_THROTTLE_CTES = """
d AS (SELECT DISTINCT device_id, boot_no, uptime_ms FROM samples),
walk(device_id, boot_no, uptime_ms) AS (
  SELECT device_id, boot_no, min(uptime_ms) FROM d WHERE uptime_ms >= 10000 GROUP BY device_id, boot_no
  UNION ALL
  SELECT w.device_id, w.boot_no,
         (SELECT min(d.uptime_ms) FROM d WHERE d.device_id = w.device_id AND d.boot_no = w.boot_no
                                         AND d.uptime_ms >= w.uptime_ms + 10000)
  FROM walk w WHERE w.uptime_ms IS NOT NULL),
p AS (
  SELECT s.* FROM (SELECT DISTINCT * FROM walk WHERE uptime_ms IS NOT NULL) w
  JOIN (SELECT DISTINCT ON (device_id, boot_no, uptime_ms) * FROM samples) s
    ON s.device_id = w.device_id AND s.boot_no = w.boot_no AND s.uptime_ms = w.uptime_ms)"""

THROTTLE_READINGS_SQL = f"""WITH RECURSIVE {_THROTTLE_CTES}
SELECT device_id, boot_no, uptime_ms, temp_c, humidity, latitude, longitude FROM p"""

EDGE_PUBLISH_READINGS_SQL = f"""WITH RECURSIVE {_THROTTLE_CTES}
SELECT device_id, boot_no, uptime_ms, 'fleet/telemetry/' || device_id AS topic,
       CASE WHEN lower(temp_c::VARCHAR) LIKE '%nan' THEN NULL ELSE round(temp_c * 100.0) / 100.0 END AS temp_c,
       humidity,
       CASE WHEN ({_SHOCK_P1}) > 0.85 THEN 'true' ELSE 'false' END AS ml_shock_prediction,
       CASE WHEN r[2] > r[1] AND r[2] > r[3] THEN 'Bumpy' WHEN r[3] > r[1] THEN 'Severe' ELSE 'Smooth' END AS ml_road_surface,
       CASE WHEN {_SPOIL} THEN 'true' ELSE 'false' END AS ml_spoilage_risk,
       latitude, longitude, (uptime_ms // 1000 + 1712716800)::BIGINT AS "timestamp"
FROM (SELECT *, {_ROAD_LEAF} AS r FROM p)"""


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "samples")


def score_shock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shock-tree probabilities and the 0.85 shock flag per sample."""
    return scoring.score_shock(_samples(spark, tables_dir)).select(*_ID, "p_calm", "p_shock", "is_shock")


def classify_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road-tree probabilities and surface label per sample."""
    return scoring.classify_road(_samples(spark, tables_dir)).select(
        *_ID, "p_smooth", "p_bumpy", "p_severe", "road_surface")


def detect_spoilage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spoilage flag per sample on the calibrated temperature."""
    return scoring.detect_spoilage(_samples(spark, tables_dir)).select(*_ID, "temp_c", "cal_temp", "is_spoil")


def motion_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, vertical and lateral acceleration per sample."""
    return scoring.motion_features(_samples(spark, tables_dir)).select(*_ID, "net_accel", "vertical_g", "lateral_g")


def motion_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based motion state per sample."""
    return scoring.motion_state(_samples(spark, tables_dir)).select(
        *_ID, "ml_state", "ml_label", "ml_reason", "shock_event")


def frozen_cargo_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen-cargo rule per sample: risk above -15 C."""
    return scoring.frozen_cargo_risk(_samples(spark, tables_dir)).select(*_ID, "temp_c", "frozen_risk")


def shock_latch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The display's latched shock alert per sample."""
    return sequences.shock_latch(_samples(spark, tables_dir)).select(*_ID, "is_shock", "latched")


def reading_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status shown on the truck per sample: SHOCK (latched), else SPOIL, else OK."""
    latched = sequences.shock_latch(_samples(spark, tables_dir), keep=["temp_c", "humidity"])
    scored = scoring.detect_spoilage(latched)
    status = (F.when(F.col("latched"), F.lit("SHOCK")).when(F.col("is_spoil"), F.lit("SPOIL"))
               .otherwise(F.lit("OK")))
    return scored.select(*_ID, status.alias("status"))


def throttle_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The samples a truck publishes: greedy, at most one per 10 s since the last one sent."""
    return sequences.throttle(_samples(spark, tables_dir)).select(
        *_ID, "temp_c", "humidity", "latitude", "longitude")


def _flag_text(c: str):
    return F.when(F.col(c), F.lit("true")).otherwise(F.lit("false"))


def published_readings(samples: DataFrame) -> DataFrame:
    """Throttle, then score and format what a device publishes (one row per message)."""
    sent = scoring.score_all(sequences.throttle(samples))
    return sent.select(
        *_ID,
        device_topic("device_id").alias("topic"),
        nan_to_null(round_half_away("temp_c", 2)).alias("temp_c"),
        "humidity",
        _flag_text("is_shock").alias("ml_shock_prediction"),
        F.col("road_surface").alias("ml_road_surface"),
        _flag_text("is_spoil").alias("ml_spoilage_risk"),
        "latitude", "longitude",
        uptime_to_epoch("uptime_ms").alias("timestamp"))


MESSAGE_FIELDS = ("device_id", "temp_c", "humidity", "ml_shock_prediction", "ml_road_surface",
                  "ml_spoilage_risk", "latitude", "longitude", "timestamp")


def encode(readings: DataFrame) -> DataFrame:
    """Nine-field JSON payload (flags as strings, null fields kept) and topic per reading.

    JSON has no NaN and no infinity: a failed sensor's value is null.
    """
    numbers = {f.name for f in readings.schema if isinstance(f.dataType, DoubleType)}
    finite = lambda c: F.when(F.abs(c) < float("inf"), F.col(c)).alias(c) if c in numbers else F.col(c)
    payload = F.to_json(F.struct(*map(finite, MESSAGE_FIELDS)), {"ignoreNullFields": "false"})
    return readings.select(*_ID, "topic", payload.alias("payload"))


def edge_publish_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score, throttle and publish: writes (topic, payload) messages and returns the published readings."""
    target = out_dir or new_run_dir(spark, "edge_publish")
    readings_path = f"{target}/published_readings.parquet"
    published_readings(_samples(spark, tables_dir)).write.mode("overwrite").parquet(readings_path)
    readings = spark.read.parquet(readings_path)
    encode(readings).select("topic", "payload").write.mode("overwrite").json(f"{target}/messages")
    return readings


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device's JSON message and topic for each published reading."""
    return encode(published_readings(_samples(spark, tables_dir)))
