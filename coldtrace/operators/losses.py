"""What spoiled cargo costs: verdicts by each cargo's own limit, and losses day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions import lenient_flag, nan_to_null, utc_text_time
from coldtrace.operators import marts

# Highest safe temperature in °C by cargo type. Ambient cargo has none; any other type has the fleet's general limit.
FROZEN_LIMIT = -15.0
FROZEN, AMBIENT = "frozen", "ambient"


def verdicts_by_cargo_limit(t: DataFrame, trucks: DataFrame) -> DataFrame:
    """Each truck's verdict and loss by its own cargo's limit, beside the verdict by the fleet's general limit.

    A temperature equal to the limit is safe. Trucks that are not in the register have the general limit.
    """
    cargo = trucks.select("device_id", F.lower("cargo_type").alias("cargo_type"))
    limit = F.when(F.col("cargo_type") == FROZEN, FROZEN_LIMIT).when(
        ~F.col("cargo_type").eqNullSafe(F.lit(AMBIENT)), marts.MAX_SAFE_TEMP)
    judged = marts.spoilage_results(t).join(cargo, "device_id", "left").withColumn("temp_limit", limit)
    spoiled = F.coalesce(F.col("max_temp") > F.col("temp_limit"), F.lit(False)) | (F.col("total_shocks") > 0)
    return judged.select(
        "device_id", "cargo_type", "temp_limit", "max_temp", "total_shocks",
        F.when(spoiled, marts.SPOILED).otherwise(marts.SAFE).alias("status"),
        F.when(spoiled, marts.LOSS_PER_SPOILED_TRUCK).otherwise(0.0).alias("financial_loss"),
        F.col("status").alias("worker_status"))


def daily_losses(t: DataFrame, trucks: DataFrame, groupings: tuple[str, ...] = ("cargo_type", "region")) -> DataFrame:
    """Trucks, readings, triggers and losses per day of arrival, for the fleet and for each grouping of the register.

    A trigger is a reading above the general limit or with a shock. A truck is lost once, on the day of its first
    trigger. Readings are first reduced to one row per truck and day; only those rows are joined and grouped.
    """
    trigger = (nan_to_null("temp_c") > marts.MAX_SAFE_TEMP) | lenient_flag("ml_shock_prediction")
    readings = t.select("device_id", F.to_date(utc_text_time("ingested_at")).alias("day"), trigger.alias("trigger"))
    days = (readings.where(F.col("device_id").isNotNull() & F.col("day").isNotNull())
            .groupBy("device_id", "day").agg(F.count(F.lit(1)).alias("readings"), F.count_if("trigger").alias("triggers")))
    first = F.min(F.when(F.col("triggers") > 0, F.col("day"))).over(Window.partitionBy("device_id"))
    known = days.withColumn("spoils", F.col("day").eqNullSafe(first)).join(trucks.select("device_id", *groupings), "device_id", "left")

    fleet = F.struct(F.lit("fleet").alias("grouping"), F.lit(None).cast("string").alias("group_value"))
    groups = F.array(fleet, *(F.struct(F.lit(g).alias("grouping"), F.col(g).alias("group_value")) for g in groupings))
    newly = F.count_if("spoils")
    return known.withColumn("group", F.explode(groups)).groupBy("day", "group.grouping", "group.group_value").agg(
        F.count(F.lit(1)).alias("trucks"), F.sum("readings").alias("readings"), F.sum("triggers").alias("triggers"),
        newly.alias("newly_spoiled"), (newly * marts.LOSS_PER_SPOILED_TRUCK).alias("financial_loss"))
