"""Temperature quantiles from daily summaries, and days on which a truck's cooling changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions import nan_to_null, utc_text_time

# Size of a KLL sketch. The rank error of a quantile is then about 0.3 % (at 99 % confidence); up to 1,000 readings are exact.
SKETCH_SIZE = 1000

# A day's distance from usual that counts as nothing, and the sum of such distances that is a shift (in standard deviations).
SLACK, ALARM = 0.5, 4.0
# Trucks whose daily means vary less than this (°C) have no shifts.
LEAST_DEVIATION = 0.001


def _readings(t: DataFrame) -> DataFrame:
    """``device_id``, ``day`` of arrival and ``temp_c`` of all readings that have the three."""
    return t.select("device_id", F.to_date(utc_text_time("ingested_at")).alias("day"), nan_to_null("temp_c").alias("temp_c")).dropna()


def daily_summaries(t: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One mergeable summary of temperatures per truck and day: ``readings`` and ``sketch``."""
    return _readings(t).groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("temp_c", F.lit(size)).alias("sketch"))


def weekly_quantiles(summaries: DataFrame, quantiles: dict[str, float] | None = None, size: int = SKETCH_SIZE) -> DataFrame:
    """Temperature quantiles per truck and week (from Monday), from daily summaries alone."""
    wanted = quantiles or {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    weeks = summaries.groupBy("device_id", F.to_date(F.date_trunc("week", "day")).alias("week_start")).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", F.lit(size)).alias("sketch"))
    return weeks.select("device_id", "week_start", "readings", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in wanted.items()))


def _shifts(days: Column, sign: int) -> Column:
    """First and last day of each shift, from a truck's days in order; the sum starts again after each one."""
    span = "array<struct<started_on:date,detected_on:date>>"
    start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("date").alias("since"), F.array().cast(span).alias("found"))

    def follow(state: Column, day: Column) -> Column:
        total = F.greatest(F.lit(0.0), state["total"] + sign * day["z"] - SLACK)
        since = F.when(state["total"] == 0, day["day"]).otherwise(state["since"])
        shift = F.array(F.struct(since.alias("started_on"), day["day"].alias("detected_on")))
        return F.struct(F.when(total > ALARM, 0.0).otherwise(total).alias("total"), since.alias("since"),
                        F.when(total > ALARM, F.concat(state["found"], shift)).otherwise(state["found"]).alias("found"))

    return F.aggregate(days, start, follow, lambda state: state["found"])


def temperature_shifts(t: DataFrame) -> DataFrame:
    """When a truck began to run warmer or colder than usual: a two-sided CUSUM over its daily mean temperatures.

    Days with fewer readings than half the truck's mean are left out. All readings are averaged before a truck's
    days are put in order, so a truck is one short list of days however much it reports.
    """
    finite = F.abs("temp_c") < F.lit(float("inf"))
    daily = _readings(t).where(finite).groupBy("device_id", "day").agg(F.count(F.lit(1)).alias("n"), F.avg("temp_c").alias("temp"))
    truck = Window.partitionBy("device_id")
    full = daily.withColumn("least", F.sum("n").over(truck) / F.count("n").over(truck) / 2).where("n >= least")
    usual = full.withColumn("usual_temp", F.avg("temp").over(truck)).withColumn("s", F.stddev_samp("temp").over(truck))
    z = ((F.col("temp") - F.col("usual_temp")) / F.col("s")).alias("z")
    trucks = usual.where(F.col("s") >= LEAST_DEVIATION).groupBy("device_id").agg(
        F.first("usual_temp").alias("usual_temp"), F.sort_array(F.collect_list(F.struct("day", "temp", z))).alias("days"))

    found = trucks.withColumn("side", F.explode(F.array(*(
        F.struct(F.lit(name).alias("direction"), _shifts(F.col("days"), sign).alias("shifts"))
        for name, sign in (("warmer", 1), ("colder", -1)))))).withColumn("shift", F.explode("side.shifts"))
    within = F.filter("days", lambda d: d["day"].between(F.col("shift.started_on"), F.col("shift.detected_on")))
    mean = F.aggregate(within, F.lit(0.0), lambda total, d: total + d["temp"]) / F.size(within)
    return found.select("device_id", "side.direction", "shift.started_on", "shift.detected_on", "usual_temp",
                        (mean - F.col("usual_temp")).alias("shift_c"))
