"""Per-truck tables rebuilt from the whole telemetry history.

``device_statistics`` (reading counts, temperature mean and variance, shocks,
mean position, last arrival) and ``spoilage_results`` (maximum temperature,
shock count, verdict and loss) are both projections of one aggregation over
``device_id``, so a refresh scans and shuffles telemetry once. The aggregation
is a plain hash aggregate: Spark combines map-side before the shuffle, so a
truck holding a large share of the rows costs one partial row per task.

Device ids are compared as exact text; rows without a device id are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.functions import lenient_flag, nan_to_null

# Verdict rule of the per-truck spoilage table.
MAX_SAFE_TEMP = 8.0
LOSS_PER_SPOILED_TRUCK = 50000.0
SPOILED, SAFE = "SPOILED", "SAFE"
CRITICAL_BREACH, NO_REASON = "Critical Breach", "None"
TEMPERATURE_BREACH, SHOCK_EVENT = "Temperature Breach", "Shock Event"


def device_aggregates(t: DataFrame, max_safe_temp: float = MAX_SAFE_TEMP) -> DataFrame:
    """One row per non-null device_id with every per-truck aggregate the marts need."""
    temp = nan_to_null("temp_c")
    shock = lenient_flag("ml_shock_prediction")
    return (t.where(F.col("device_id").isNotNull())
             .groupBy("device_id")
             .agg(F.count(F.lit(1)).alias("reading_count"),
                  F.avg(temp).alias("_avg_temp"),
                  F.var_samp(temp).alias("_var_temp"),
                  F.stddev_samp(temp).alias("_std_temp"),
                  F.max(temp).alias("max_temp"),
                  F.count_if(shock).alias("total_shocks"),
                  F.count_if((temp > F.lit(max_safe_temp)) | shock).alias("spoilage_count"),
                  F.avg("latitude").alias("_avg_lat"),
                  F.avg("longitude").alias("_avg_lon"),
                  F.max("ingested_at").alias("last_seen")))


_STAT_COLUMNS = ("reading_count", "avg_temp", "temp_variance", "shock_events", "avg_latitude", "avg_longitude",
                 "last_seen")
_VERDICT_COLUMNS = ("max_temp", "total_shocks", "spoilage_reason", "status", "financial_loss")


def _stat_exprs() -> dict:
    zero = F.lit(0.0)
    return {
        "reading_count": F.col("reading_count"),
        "avg_temp": F.coalesce("_avg_temp", zero),
        "temp_variance": F.coalesce("_var_temp", zero),
        "shock_events": F.col("total_shocks"),
        "avg_latitude": F.coalesce("_avg_lat", zero),
        "avg_longitude": F.coalesce("_avg_lon", zero),
        "last_seen": F.col("last_seen"),
    }


def _verdict_exprs(detailed: bool, max_safe_temp: float, loss: float) -> dict:
    temp_breach = F.coalesce(F.col("max_temp") > F.lit(max_safe_temp), F.lit(False))
    shocked = F.col("total_shocks") > 0
    spoiled = temp_breach | shocked
    if detailed:
        reason = F.concat_ws(", ", F.when(temp_breach, F.lit(TEMPERATURE_BREACH)), F.when(shocked, F.lit(SHOCK_EVENT)))
    else:
        reason = F.lit(CRITICAL_BREACH)
    return {
        "max_temp": F.col("max_temp"),
        "total_shocks": F.col("total_shocks"),
        "spoilage_reason": F.when(spoiled, reason).otherwise(F.lit(NO_REASON)),
        "status": F.when(spoiled, F.lit(SPOILED)).otherwise(F.lit(SAFE)),
        "financial_loss": F.when(spoiled, F.lit(loss)).otherwise(F.lit(0.0)),
        "spoilage_count": F.col("spoilage_count"),
    }


def statistics_from_aggregates(agg: DataFrame) -> DataFrame:
    """device_statistics columns; missing means and variances are filled with 0.0."""
    e = _stat_exprs()
    return agg.select("device_id", *[e[c].alias(c) for c in _STAT_COLUMNS])


def spoilage_from_aggregates(agg: DataFrame, max_safe_temp: float = MAX_SAFE_TEMP,
                             loss: float = LOSS_PER_SPOILED_TRUCK) -> DataFrame:
    """spoilage_results: SPOILED ('Critical Breach', loss) when max_temp > 8.0 or any shock, else SAFE."""
    e = _verdict_exprs(False, max_safe_temp, loss)
    return agg.select("device_id", *[e[c].alias(c) for c in _VERDICT_COLUMNS])


def detailed_from_aggregates(agg: DataFrame, max_safe_temp: float = MAX_SAFE_TEMP,
                             loss: float = LOSS_PER_SPOILED_TRUCK) -> DataFrame:
    """Spoilage verdict naming the rules that fired, plus the count of triggering readings."""
    e = _verdict_exprs(True, max_safe_temp, loss)
    return agg.select("device_id", *[e[c].alias(c) for c in _VERDICT_COLUMNS + ("spoilage_count",)])


def device_statistics(t: DataFrame) -> DataFrame:
    return statistics_from_aggregates(device_aggregates(t))


def spoilage_results(t: DataFrame, max_safe_temp: float = MAX_SAFE_TEMP,
                     loss: float = LOSS_PER_SPOILED_TRUCK) -> DataFrame:
    return spoilage_from_aggregates(device_aggregates(t, max_safe_temp), max_safe_temp, loss)


def spoilage_results_detailed(t: DataFrame, max_safe_temp: float = MAX_SAFE_TEMP,
                              loss: float = LOSS_PER_SPOILED_TRUCK) -> DataFrame:
    return detailed_from_aggregates(device_aggregates(t, max_safe_temp), max_safe_temp, loss)


def device_extremes(t: DataFrame) -> DataFrame:
    """All-time maximum temperature and shock count per truck, no null filling."""
    return device_aggregates(t).select("device_id", "max_temp", "total_shocks")


def temp_std_dev(t: DataFrame) -> DataFrame:
    """Sample standard deviation of temperature per truck; 0.0 below two values."""
    return device_aggregates(t).select("device_id", F.coalesce("_std_temp", F.lit(0.0)).alias("temp_std_dev"))


def device_marts(t: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both per-truck tables as separate frames over one aggregation (to store them)."""
    agg = device_aggregates(t)
    return statistics_from_aggregates(agg), spoilage_from_aggregates(agg)


def device_tables(t: DataFrame, detailed: bool = False, max_safe_temp: float = MAX_SAFE_TEMP,
                  loss: float = LOSS_PER_SPOILED_TRUCK) -> DataFrame:
    """Both per-truck tables side by side, one row per truck, from a single aggregation.

    This is the one-to-one join of ``spoilage_results`` (or its detailed form)
    with ``device_statistics``, computed without a join: both are projections
    of the same aggregate row, so telemetry is scanned and shuffled once.
    """
    agg = device_aggregates(t, max_safe_temp)
    verdict = _verdict_exprs(detailed, max_safe_temp, loss)
    verdict_cols = _VERDICT_COLUMNS + (("spoilage_count",) if detailed else ())
    stats = _stat_exprs()
    return agg.select("device_id", *[verdict[c].alias(c) for c in verdict_cols],
                      *[stats[c].alias(c) for c in _STAT_COLUMNS])
