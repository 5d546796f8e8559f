"""Dashboard views over the telemetry fact table.

Fleet totals, the sync-lag gauge, the road-surface pie, loss and routing
advice, the alert table and the temperature timeline. Every view is one scan
of telemetry; the totals are global aggregates (partial per task, one tiny
final merge), the alert log is a top-k that each task pre-limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.functions import epoch_to_time, exact_flag, format_usd, lenient_flag, nan_to_null
from coldtrace.operators.cleaning import sync_delay

# Loss booked per spoilage-flagged reading on the dashboard (per reading, not per truck).
LOSS_PER_SPOILAGE_READING = 50000.0
# Fleet-wide shock readings above which the dashboard advises re-routing.
MAX_SHOCKS_BEFORE_REROUTE = 10
# Temperature limit line of the thermal stability chart.
TEMP_LIMIT = 8.0
# Sync-lag gauge bands in seconds: lower band below 15, upper band from 15.
SYNC_BAND_SPLIT = 15.0
SYNC_BANDS = ("0-15", "15-60")
# Dashboard message texts, exactly as displayed.
LOSS_MESSAGE_PREFIX = "🚨 ASSET SPOILAGE: -$"
LOSS_MESSAGE_SUFFIX = " USD Revenue Loss."
NO_LOSS_MESSAGE = "✅ Zero Thermal Losses."
REROUTE_MESSAGE = "⚠️ ROUTING AI: High Kinetic Degredation Detected! Re-routing trucks via Highway 4A."
NOMINAL_MESSAGE = "✅ Highway Logistics Nominal."


def fleet_overview(t: DataFrame) -> DataFrame:
    """Trucks ever seen (null counts as one more value), shock readings and spoilage alerts.

    Distinct devices are counted from a per-device pre-aggregate, so the rows
    of a busy truck collapse map-side before anything is shuffled.
    """
    per_device = (t.groupBy("device_id")
                   .agg(F.count_if(exact_flag("ml_shock_prediction")).alias("shocks"),
                        F.count_if(exact_flag("ml_spoilage_risk")).alias("spoils")))
    return per_device.agg(F.count(F.lit(1)).alias("active_trucks"),
                          F.coalesce(F.sum("shocks"), F.lit(0)).cast("long").alias("total_shocks"),
                          F.coalesce(F.sum("spoils"), F.lit(0)).cast("long").alias("spoilage_alerts"))


def sync_health(t: DataFrame, split: float = SYNC_BAND_SPLIT) -> DataFrame:
    """Mean measured sync lag and its gauge band ('0-15' below ``split``, else '15-60')."""
    avg = sync_delay(t).agg(F.avg("sync_delay").alias("avg_delay"))
    return avg.withColumn("band", F.when(F.col("avg_delay") < F.lit(split), F.lit(SYNC_BANDS[0]))
                                   .when(F.col("avg_delay") >= F.lit(split), F.lit(SYNC_BANDS[1])))


def road_surface_mix(t: DataFrame) -> DataFrame:
    """Rows per reported surface label (null is its own group) and each label's share."""
    counts = t.groupBy("ml_road_surface").agg(F.count(F.lit(1)).alias("n"))
    # The grand total is a scalar subquery over the per-label counts: computed
    # once, no join and no single-partition window.
    total = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("share", F.col("n") / total)


def financial_impact(t: DataFrame, loss: float = LOSS_PER_SPOILAGE_READING) -> DataFrame:
    """Spoilage-flagged readings x ``loss``, with the dashboard's loss message."""
    agg = t.agg(F.count_if(exact_flag("ml_spoilage_risk")).alias("total_spoilage"))
    amount = F.col("total_spoilage").cast("double") * F.lit(float(loss))
    return agg.select(
        "total_spoilage",
        amount.alias("financial_loss"),
        F.when(amount > 0, F.concat(F.lit(LOSS_MESSAGE_PREFIX), format_usd(amount), F.lit(LOSS_MESSAGE_SUFFIX)))
         .otherwise(F.lit(NO_LOSS_MESSAGE)).alias("message"))


def routing_advice(t: DataFrame, max_shocks: int = MAX_SHOCKS_BEFORE_REROUTE) -> DataFrame:
    """Advise re-routing when fleet-wide shock readings are strictly above ``max_shocks``."""
    agg = t.agg(F.count_if(exact_flag("ml_shock_prediction")).alias("total_shocks"))
    return agg.select(
        "total_shocks",
        (F.col("total_shocks") > F.lit(max_shocks)).alias("reroute"),
        F.when(F.col("total_shocks") > F.lit(max_shocks), F.lit(REROUTE_MESSAGE))
         .otherwise(F.lit(NOMINAL_MESSAGE)).alias("message"))


def _alert_candidates(t: DataFrame) -> DataFrame:
    flagged = t.where(exact_flag("ml_shock_prediction") | exact_flag("ml_spoilage_risk"))
    return sync_delay(flagged)


def alert_rows(t: DataFrame) -> DataFrame:
    """Rows with a shock or spoilage alert (exact flags), in the alert-table shape."""
    return _alert_candidates(t).select(
        "device_id",
        epoch_to_time("timestamp").alias("event_time"),
        nan_to_null("temp_c").alias("temp_c"),
        "ml_road_surface",
        "sync_delay")


def alert_log(t: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest alerts fleet-wide, numbered 1..n.

    Newest by device time (nulls last), ties broken by arrival text, device id
    and temperature. ``orderBy().limit()`` plans as a top-k: each task keeps
    its own best ``n`` rows and only those reach the final merge.
    """
    rows = _alert_candidates(t).select(
        "device_id", "timestamp", "ingested_at",
        nan_to_null("temp_c").alias("temp_c"), "ml_road_surface", "sync_delay")
    top = rows.orderBy(F.col("timestamp").desc_nulls_last(), F.col("ingested_at").asc_nulls_last(),
                       F.col("device_id").asc_nulls_last(), F.col("temp_c").asc_nulls_last()).limit(n)
    from pyspark.sql import Window
    order = Window.orderBy(F.col("timestamp").desc_nulls_last(), F.col("ingested_at").asc_nulls_last(),
                           F.col("device_id").asc_nulls_last(), F.col("temp_c").asc_nulls_last())
    return top.select(F.row_number().over(order).cast("int").alias("row_no"), "device_id",
                      epoch_to_time("timestamp").alias("event_time"), "temp_c", "ml_road_surface", "sync_delay")


def temperature_timeline(t: DataFrame, limit: float = TEMP_LIMIT) -> DataFrame:
    """Per-truck temperature series with the constant limit line."""
    return t.select("device_id", epoch_to_time("timestamp").alias("event_time"),
                    nan_to_null("temp_c").alias("temp_c"), F.lit(float(limit)).alias("temp_limit"))


def truck_detail(t: DataFrame, device_id: str) -> DataFrame:
    """Full history of one truck: the filter is pushed into the scan, and over the
    device-partitioned lake (``sources.tables.read_lake``) it prunes to that truck's folders."""
    return (t.where(F.col("device_id") == F.lit(device_id))
             .select("device_id", epoch_to_time("timestamp").alias("event_time"),
                     nan_to_null("temp_c").alias("temp_c"), "humidity",
                     lenient_flag("ml_shock_prediction").alias("is_shock"), "ml_road_surface",
                     "latitude", "longitude", "ingested_at"))
