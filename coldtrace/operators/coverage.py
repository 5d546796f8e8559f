"""When trucks were heard from and where they were: stretches of readings, hours covered, and the position behind each reading.

A busy truck's rows are never ordered in one place. They are first reduced, or ordered, within each
hour; what one hour leaves to the next is a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions import seconds_between, utc_text_time
from coldtrace.functions.time import rfc3339_time
from coldtrace.operators.copies import repeat_rows

SILENCE = "10 minutes"

_HOUR = 3_600_000_000  # microseconds


def _hour(time: str) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(_HOUR))


def arrivals(t: DataFrame) -> DataFrame:
    """``device_id`` and ``moment`` of all telemetry rows with a truck and a readable arrival time."""
    moments = t.select("device_id", utc_text_time("ingested_at").alias("moment"))
    return moments.where(F.col("device_id").isNotNull() & F.col("moment").isNotNull())


def merge_stretches(stretches: DataFrame, *within: str, silence: str = SILENCE) -> DataFrame:
    """Join stretches (``device_id``, ``first``, ``last``) of a truck that are at most ``silence`` apart; only within equal columns ``within``."""
    keys = ["device_id", *within]
    ordered = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > F.col("reached") + F.expr(f"INTERVAL {silence}"), F.lit(True))
    numbered = stretches.withColumn("reached", reached).withColumn("number", F.sum(begins.cast("long")).over(ordered))
    return numbered.groupBy(*keys, "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def stretches_of(moments: DataFrame, silence: str = SILENCE) -> DataFrame:
    """Stretches in which a truck was never silent for longer than ``silence``: ``device_id``, ``first``, ``last``."""
    hours = moments.distinct().select("device_id", F.col("moment").alias("first"), F.col("moment").alias("last"), _hour("moment").alias("hour"))
    return merge_stretches(merge_stretches(hours, "hour", silence=silence).drop("hour"), silence=silence)


def silences(stretches: DataFrame, silence: str = SILENCE) -> DataFrame:
    """The silences between and after the stretches; one that lasts counts once the fleet has been heard ``silence`` later."""
    after = F.lead("first").over(Window.partitionBy("device_id").orderBy("first"))
    alert_at = F.col("last") + F.expr(f"INTERVAL {silence}")
    newest = stretches.agg(F.max("last")).scalar()
    found = stretches.select("device_id", F.col("last").alias("silent_since"), alert_at.alias("alert_at"), after.alias("resumed_at"))
    return found.where(F.col("resumed_at").isNotNull() | (newest > F.col("alert_at")))


def availability(t: DataFrame) -> DataFrame:
    """Hours with and without readings, per truck and day from its first reading to the fleet's last day."""
    hours = arrivals(t).select("device_id", F.to_date("moment").alias("day"), F.hour("moment").alias("hour")).distinct()
    days = hours.groupBy("device_id", "day").agg(F.count("*").cast("int").alias("covered_hours"))
    since, until = days.groupBy("device_id").agg(F.min("day").alias("since")), days.agg(F.max("day")).scalar()
    every = since.withColumn("until", until).select("device_id", F.explode(F.sequence("since", "until")).alias("day"))
    covered = F.coalesce("covered_hours", F.lit(0))
    return every.join(days, ["device_id", "day"], "left").select("device_id", "day", covered.alias("covered_hours"), (24 - covered).alias("silent_hours"))


def position_at_reading(t: DataFrame, locations: DataFrame) -> DataFrame:
    """Each telemetry row with its truck's last logged position at or before its arrival, and that position's age.

    Positions count with an RFC 3339 time and real coordinates; 0, 0 stands for none. Of several at one instant
    the northernmost, then the easternmost counts. Positions and readings of a truck are put in order hour by hour;
    each hour begins with the last position of those before it.
    """
    real = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude") & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    place = F.struct(F.col("moment").alias("position_time"), "latitude", "longitude")
    logged = locations.select("device_id", rfc3339_time("timestamp").alias("moment"), "latitude", "longitude").where(
        F.col("device_id").isNotNull() & F.col("moment").isNotNull() & real)
    places = logged.groupBy("device_id", "moment").agg(F.max(place).alias("place")).withColumn("hour", _hour("moment"))
    readings = t.groupBy("device_id", "ingested_at", "temp_c").agg(F.count("*").alias("copies")).withColumn("moment", utc_text_time("ingested_at"))
    placed = F.col("device_id").isNotNull() & F.col("moment").isNotNull()
    known = readings.where(placed).withColumn("hour", _hour("moment"))

    hours = places.groupBy("device_id", "hour").agg(F.max("place").alias("place")).unionByName(
        known.select("device_id", "hour").distinct(), allowMissingColumns=True).groupBy("device_id", "hour").agg(F.max("place").alias("place"))
    earlier = Window.partitionBy("device_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    entering = hours.select("device_id", "hour", F.max("place").over(earlier).alias("place")).where(F.col("place").isNotNull())

    rows = places.unionByName(entering, allowMissingColumns=True).unionByName(known, allowMissingColumns=True)
    # In each hour: what enters it, then by time, positions before the readings of the same instant.
    so_far = Window.partitionBy("device_id", "hour").orderBy(F.asc_nulls_first("moment"), F.col("copies").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("place", F.max("place").over(so_far)).where(F.col("copies").isNotNull())
    both = found.select(*readings.columns, "place").unionByName(readings.where(~placed), allowMissingColumns=True)
    result = both.select("device_id", "ingested_at", "temp_c", "place.*", seconds_between(F.col("moment"), F.col("place.position_time")).alias("age_s"), "copies")
    return repeat_rows(result, "copies")
