"""The bridge: decoded device messages to typed staging rows and position rows.

Each accepted message becomes one staging row and one position row; a plan
with no shuffle (filter, parse, project). Missing or wrongly typed fields take
per-field defaults: device id 'unknown', numbers 0.0, timestamp 0, flags
false, surface 'Smooth'. A payload that is valid JSON but not an object gives
an all-defaults row.

Two dialects read the flags:

* ``bridge``: the bridge's own keys ``is_shock``, ``is_spoil`` (JSON booleans)
  and ``road_surface`` (string); producers' ``ml_*`` keys are ignored.
* ``lenient``: also accepts the producers' ``ml_shock_prediction`` /
  ``ml_spoilage_risk`` (JSON boolean or the exact strings 'true'/'false') and
  ``ml_road_surface``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.functions.json import as_boolean, as_integer, as_number, as_string, field
from coldtrace.functions.time import utc_micros_text
from coldtrace.sources.messages import parse_messages

# Per-field defaults of the bridge.
DEFAULT_DEVICE = "unknown"
DEFAULT_SURFACE = "Smooth"


def _flag_text(f: Column) -> Column:
    text = as_string(f)
    return F.coalesce(as_boolean(f), F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False)))


def extract_telemetry(parsed: DataFrame, dialect: str = "bridge", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows from messages with a ``_json`` variant column; columns named in ``keep`` follow them."""
    if dialect not in ("bridge", "lenient"):
        raise ValueError(f"unknown dialect {dialect!r}")
    v = F.col("_json")

    def num(name: str) -> Column:
        return F.coalesce(as_number(field(v, name)), F.lit(0.0))

    shock = as_boolean(field(v, "is_shock"))
    spoil = as_boolean(field(v, "is_spoil"))
    surface = as_string(field(v, "road_surface"))
    if dialect == "lenient":
        shock = F.coalesce(shock, _flag_text(field(v, "ml_shock_prediction")))
        spoil = F.coalesce(spoil, _flag_text(field(v, "ml_spoilage_risk")))
        surface = F.coalesce(surface, as_string(field(v, "ml_road_surface")))
    return parsed.select(
        F.coalesce(as_string(field(v, "device_id")), F.lit(DEFAULT_DEVICE)).alias("device_id"),
        num("temp_c").alias("temp_c"),
        num("humidity").alias("humidity"),
        F.coalesce(shock, F.lit(False)).alias("is_shock"),
        F.coalesce(surface, F.lit(DEFAULT_SURFACE)).alias("road_surface"),
        F.coalesce(spoil, F.lit(False)).alias("is_spoil"),
        num("latitude").alias("latitude"),
        num("longitude").alias("longitude"),
        F.coalesce(as_integer(field(v, "timestamp")), F.lit(0).cast("long")).alias("timestamp"),
        F.col("arrived_at").alias("ingested_at"),
        *keep,
    )


def location_feed(parsed: DataFrame) -> DataFrame:
    """Position rows: device, coordinates (0.0 unless JSON numbers) and arrival time text."""
    v = F.col("_json")
    return parsed.select(
        F.coalesce(as_string(field(v, "device_id")), F.lit(DEFAULT_DEVICE)).alias("device_id"),
        F.coalesce(as_number(field(v, "latitude")), F.lit(0.0)).alias("latitude"),
        F.coalesce(as_number(field(v, "longitude")), F.lit(0.0)).alias("longitude"),
        utc_micros_text("arrived_at").alias("arrived_text"),
    )


def accelerometer_readings(messages: DataFrame) -> DataFrame:
    """One row per different message with a number for at least one axis; anything missing or of another type is null.

    A message delivered again is the same reading, and keeps its first arrival.
    """
    once = messages.groupBy("topic", "payload").agg(F.min("arrived_at").alias("arrived_at"))
    v = F.col("_json")
    typed = {"timestamp": as_integer, "accel_x": as_number, "accel_y": as_number, "accel_z": as_number,
             "ml_state": as_integer, "ml_label": as_string, "ml_reason": as_string, "ml_confidence": as_number}
    rows = parse_messages(once).select(
        F.coalesce(as_string(field(v, "device_id")), F.lit(DEFAULT_DEVICE)).alias("device_id"),
        *(read(field(v, name)).alias(name) for name, read in typed.items()), "arrived_at")
    return rows.where("coalesce(accel_x, accel_y, accel_z) IS NOT NULL")


def as_telemetry(rows: DataFrame) -> DataFrame:
    """Typed staging rows in the columns of the telemetry table, with ``first_arrived_at`` as a time and any further columns."""
    renamed = rows.withColumn("first_arrived_at", F.col("ingested_at")).withColumn("ingested_at", utc_micros_text("ingested_at"))
    for flag, column in (("is_shock", "ml_shock_prediction"), ("is_spoil", "ml_spoilage_risk")):
        renamed = renamed.withColumn(flag, F.col(flag).cast("string")).withColumnRenamed(flag, column)
    return renamed.withColumnRenamed("road_surface", "ml_road_surface")
