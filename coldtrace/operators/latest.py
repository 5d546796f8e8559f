"""Latest rows per truck, and the map and ticker views built on them.

"Latest" keeps every row at a truck's greatest time: ties (two positions in
the same second) and repeated lines all survive. Each truck's greatest time
comes from an aggregate that tasks prepare before the shuffle; joining it back
needs no truck's rows in one place, so the many rows of a truck that all tie
can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.functions import exact_flag, format_gps, position_order
from coldtrace.functions.time import rfc3339_time
from coldtrace.operators.copies import repeat_rows

MARKER_ALERT, MARKER_OK = "red", "green"


def latest_rows(df: DataFrame, key: str, order: Column) -> DataFrame:
    """Every row whose ``order`` equals the greatest non-null ``order`` of its ``key``.

    Rows with a null ``order`` are ignored; a null key is one group of its own.
    """
    ordered = df.withColumn("_order", order)
    best = ordered.groupBy(F.col(key).alias("_key")).agg(F.max("_order").alias("_best"))
    latest = F.col(key).eqNullSafe(F.col("_key"))
    # Null-safe, as a plain comparison would first filter the rows by `order` and so work it out once more.
    greatest = F.col("_best").isNotNull() & F.col("_order").eqNullSafe(F.col("_best"))
    return ordered.join(best, latest & greatest).drop("_order", "_key", "_best")


def with_position_order(locations: DataFrame, name: str) -> DataFrame:
    """Add column ``name``, which sorts positions by their time; null if that is unreadable."""
    parsed = locations.withColumn("_micros", F.unix_micros(rfc3339_time("timestamp")))
    return parsed.withColumn(name, position_order("timestamp", "_micros")).drop("_micros")


def latest_positions(locations: DataFrame) -> DataFrame:
    """Each truck's position rows at its greatest readable time (epoch digits or RFC 3339)."""
    return latest_rows(with_position_order(locations, "_time"), "device_id", F.col("_time")).select(
        "device_id", "latitude", "longitude", "timestamp")


def latest_readings(t: DataFrame) -> DataFrame:
    """Each truck's telemetry rows at its greatest device timestamp, ties kept."""
    return latest_rows(t, "device_id", F.col("timestamp")).select(
        "device_id", "timestamp", "temp_c", "ml_shock_prediction", "ml_spoilage_risk",
        "latitude", "longitude", "ingested_at")


def fleet_map(locations: DataFrame, t: DataFrame) -> DataFrame:
    """Latest positions left-joined to latest readings, coloured red on any alert, else green.

    Every latest position pairs with every latest reading of its truck. Instead
    of a many-to-many join, the readings are first reduced to one row per
    truck (how many are red, how many green), the join is many-to-one, and the
    pairs are regenerated per position row. A truck without readings keeps one
    row with a null colour.
    """
    return fleet_map_from_readings(locations, latest_readings(t))


def fleet_map_from_readings(locations: DataFrame, readings: DataFrame) -> DataFrame:
    """``fleet_map`` with each truck's latest readings already at hand."""
    alert = exact_flag("ml_shock_prediction") | exact_flag("ml_spoilage_risk")
    colours = (readings.where(F.col("device_id").isNotNull())
                       .groupBy("device_id", F.when(alert, MARKER_ALERT).otherwise(MARKER_OK).alias("marker_color"))
                       .agg(F.count(F.lit(1)).alias("_pairs")))
    joined = latest_positions(locations).select("device_id", "latitude", "longitude").join(colours, "device_id", "left")
    return repeat_rows(joined.withColumn("_pairs", F.coalesce("_pairs", F.lit(1).cast("long"))), "_pairs")


def gps_ticker(locations: DataFrame) -> DataFrame:
    """Ticker text of each truck's latest coordinates, sorted by truck id."""
    return (latest_positions(locations)
            .select("device_id", format_gps("latitude", "longitude").alias("ticker_text"))
            .orderBy("device_id"))
