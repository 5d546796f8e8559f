"""Mergeable summaries of telemetry behind the dashboard views.

Every dashboard view except the raw timeline is a function of a small
summary that can be merged: per-device flag counts, per-label row counts,
sync-lag sums, centred regression sums, the newest alerts and each device's
latest readings. A stream keeps these summaries as state and merges each
micro-batch into them, so a refresh costs O(batch + state) instead of a scan
of the whole history; the views are then finished from the state exactly as
the batch views are computed from telemetry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.functions import epoch_to_time, exact_flag, format_usd, nan_to_null
from coldtrace.operators import dashboard, forecast
from coldtrace.operators.cleaning import sync_delay
from coldtrace.operators.copies import repeat_rows
from coldtrace.operators.latest import latest_rows

ROLLUPS = ("per_device", "per_label", "sync", "regression", "alerts", "latest_readings")
ALERT_LOG_SIZE = 10


def _alert_order() -> list:
    return [F.col("timestamp").desc_nulls_last(), F.col("ingested_at").asc_nulls_last(),
            F.col("device_id").asc_nulls_last(), F.col("temp_c").asc_nulls_last()]



_READING = ["device_id", "timestamp", "temp_c", "ml_shock_prediction", "ml_spoilage_risk", "latitude",
            "longitude", "ingested_at"]


def rollup(t: DataFrame) -> dict[str, DataFrame]:
    """The summaries of one set of telemetry rows."""
    alerts = (sync_delay(t.where(exact_flag("ml_shock_prediction") | exact_flag("ml_spoilage_risk")))
              .select("device_id", "timestamp", "ingested_at", nan_to_null("temp_c").alias("temp_c"),
                      "ml_road_surface", "sync_delay")
              .orderBy(*_alert_order()).limit(ALERT_LOG_SIZE))
    latest = (latest_rows(t, "device_id", F.col("timestamp"))
              .groupBy(*_READING).agg(F.count(F.lit(1)).alias("_copies")))
    return {
        "per_device": t.groupBy("device_id").agg(
            F.count_if(exact_flag("ml_shock_prediction")).alias("shocks"),
            F.count_if(exact_flag("ml_spoilage_risk")).alias("spoils")),
        "per_label": t.groupBy("ml_road_surface").agg(F.count(F.lit(1)).alias("n")),
        "sync": sync_delay(t).agg(F.sum("sync_delay").alias("delay_sum"), F.count("sync_delay").alias("delay_n")),
        "regression": forecast.regression_stats(t),
        "alerts": alerts,
        "latest_readings": latest,
    }


def _merge_regression(prev: DataFrame, batch: DataFrame) -> DataFrame:
    """Combine two centred regression summaries (Chan et al.'s pairwise update)."""
    both = prev.withColumn("_side", F.lit(0)).unionByName(batch.withColumn("_side", F.lit(1)))
    cols = ["n", "mean_x", "mean_y", "sxx", "syy", "sxy"]
    wide = both.agg(*[F.max(F.when(F.col("_side") == s, F.col(c))).alias(f"{c}{s}") for s in (0, 1) for c in cols],
                    F.max("last_timestamp").alias("last_timestamp"))
    n0, n1 = F.coalesce(F.col("n0"), F.lit(0)), F.coalesce(F.col("n1"), F.lit(0))
    n = n0 + n1
    dx, dy = F.col("mean_x1") - F.col("mean_x0"), F.col("mean_y1") - F.col("mean_y0")
    w = n0.cast("double") * n1.cast("double") / n.cast("double")

    def pick(c: str, both_expr) -> F.Column:
        return F.when(n0 == 0, F.col(f"{c}1")).when(n1 == 0, F.col(f"{c}0")).otherwise(both_expr)

    return wide.select(
        n.alias("n"),
        pick("mean_x", F.col("mean_x0") + dx * n1 / n).alias("mean_x"),
        pick("mean_y", F.col("mean_y0") + dy * n1 / n).alias("mean_y"),
        pick("sxx", F.col("sxx0") + F.col("sxx1") + dx * dx * w).alias("sxx"),
        pick("syy", F.col("syy0") + F.col("syy1") + dy * dy * w).alias("syy"),
        pick("sxy", F.col("sxy0") + F.col("sxy1") + dx * dy * w).alias("sxy"),
        "last_timestamp")


def merge(prev: dict[str, DataFrame], batch: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Summaries of the union of two row sets from the summaries of each."""
    latest = latest_rows(prev["latest_readings"].unionByName(batch["latest_readings"]), "device_id",
                         F.col("timestamp"))
    return {
        "per_device": prev["per_device"].unionByName(batch["per_device"]).groupBy("device_id").agg(
            F.sum("shocks").cast("long").alias("shocks"), F.sum("spoils").cast("long").alias("spoils")),
        "per_label": prev["per_label"].unionByName(batch["per_label"]).groupBy("ml_road_surface").agg(
            F.sum("n").cast("long").alias("n")),
        "sync": prev["sync"].unionByName(batch["sync"]).agg(F.sum("delay_sum").alias("delay_sum"),
                                                            F.sum("delay_n").cast("long").alias("delay_n")),
        "regression": _merge_regression(prev["regression"], batch["regression"]),
        "alerts": prev["alerts"].unionByName(batch["alerts"]).orderBy(*_alert_order()).limit(ALERT_LOG_SIZE),
        "latest_readings": latest.groupBy(*_READING).agg(F.sum("_copies").cast("long").alias("_copies")),
    }


def views(state: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The telemetry views finished from the summaries (same columns as the batch views)."""
    per_device = state["per_device"]
    totals = per_device.agg(F.count(F.lit(1)).alias("active_trucks"),
                            F.coalesce(F.sum("shocks"), F.lit(0)).cast("long").alias("total_shocks"),
                            F.coalesce(F.sum("spoils"), F.lit(0)).cast("long").alias("spoilage_alerts"))
    labels = state["per_label"]
    total_rows = labels.agg(F.sum("n")).scalar()
    avg_delay = state["sync"].select((F.col("delay_sum") / F.col("delay_n")).alias("avg_delay"))
    spoils = F.col("spoilage_alerts")
    amount = spoils.cast("double") * F.lit(dashboard.LOSS_PER_SPOILAGE_READING)
    shocks = F.col("total_shocks")
    alert_order = Window.orderBy(*_alert_order())
    return {
        "fleet_overview": totals,
        "road_surface_mix": labels.select("ml_road_surface", "n", (F.col("n") / total_rows).alias("share")),
        "sync_health": avg_delay.withColumn(
            "band", F.when(F.col("avg_delay") < F.lit(dashboard.SYNC_BAND_SPLIT), F.lit(dashboard.SYNC_BANDS[0]))
                     .when(F.col("avg_delay") >= F.lit(dashboard.SYNC_BAND_SPLIT), F.lit(dashboard.SYNC_BANDS[1]))),
        "financial_impact": totals.select(
            spoils.alias("total_spoilage"), amount.alias("financial_loss"),
            F.when(amount > 0, F.concat(F.lit(dashboard.LOSS_MESSAGE_PREFIX), format_usd(amount),
                                        F.lit(dashboard.LOSS_MESSAGE_SUFFIX)))
             .otherwise(F.lit(dashboard.NO_LOSS_MESSAGE)).alias("message")),
        "routing_advice": totals.select(
            shocks, (shocks > F.lit(dashboard.MAX_SHOCKS_BEFORE_REROUTE)).alias("reroute"),
            F.when(shocks > F.lit(dashboard.MAX_SHOCKS_BEFORE_REROUTE), F.lit(dashboard.REROUTE_MESSAGE))
             .otherwise(F.lit(dashboard.NOMINAL_MESSAGE)).alias("message")),
        "alert_log": state["alerts"].select(
            F.row_number().over(alert_order).cast("int").alias("row_no"), "device_id",
            epoch_to_time("timestamp").alias("event_time"), "temp_c", "ml_road_surface", "sync_delay"),
        "temperature_forecast": forecast.forecast_from_stats(state["regression"]),
    }


def expand_latest_readings(latest: DataFrame) -> DataFrame:
    """Latest readings with repeats restored."""
    return repeat_rows(latest.select(*_READING, "_copies"), "_copies")
