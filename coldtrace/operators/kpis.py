"""BI measures over the two per-truck tables.

Every measure here reads ``spoilage_results`` and/or ``device_statistics``
(one row per truck), so it costs one small aggregation after the per-truck
refresh. Measures that need both take a per-truck frame with the columns of
both tables: ``coldtrace.operators.marts.device_tables`` builds it from
telemetry in one aggregation, ``related_statistics`` joins stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.functions import selected_value
from coldtrace.operators.marts import SAFE, SPOILED

# Risk tiers, from worst to best, and the mean-temperature line for MEDIUM.
RISK_TIERS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
WARM_AVG_TEMP = 6.0
# Report colours.
COLOR_SPOILED = "#E74C3C"
COLOR_SAFE = "#27AE60"
COLOR_MIXED = "#95A5A6"
COLOR_WARM = "#F39C12"


def related_statistics(spoil: DataFrame, stats: DataFrame) -> DataFrame:
    """One-to-one lookup of a truck's statistics next to its spoilage verdict."""
    return spoil.join(stats.drop(*[c for c in stats.columns if c in spoil.columns and c != "device_id"]),
                      "device_id", "left")


def device_summary(trucks: DataFrame) -> DataFrame:
    """Per-truck summary: status, reason, mean temperature and loss."""
    return trucks.select("device_id", "status", "spoilage_reason", "avg_temp", "financial_loss")


def map_color(status, avg_temp):
    """Red when spoiled, else orange when mean temperature is above 6.0, else green."""
    return (F.when(status == F.lit(SPOILED), F.lit(COLOR_SPOILED))
             .when(avg_temp > F.lit(WARM_AVG_TEMP), F.lit(COLOR_WARM))
             .otherwise(F.lit(COLOR_SAFE)))


def map_points(trucks: DataFrame) -> DataFrame:
    """One map point per truck at its mean position, coloured by verdict and mean temperature."""
    return trucks.select("device_id", "avg_latitude", "avg_longitude", "status", "reading_count", "avg_temp",
                    "financial_loss", map_color(F.col("status"), F.col("avg_temp")).alias("color"))


def risk_level(trucks: DataFrame) -> DataFrame:
    """CRITICAL (spoiled by both rules), HIGH (spoiled), MEDIUM (mean > 6.0) or LOW; first match wins.

    ``trucks`` holds the detailed verdict (reason naming the rules) and ``avg_temp``.
    """
    reason = F.lower(F.col("spoilage_reason"))
    spoiled = F.col("status") == F.lit(SPOILED)
    tier = (F.when(spoiled & reason.contains("temperature") & reason.contains("shock"), F.lit(RISK_TIERS[0]))
             .when(spoiled, F.lit(RISK_TIERS[1]))
             .when(F.col("avg_temp") > F.lit(WARM_AVG_TEMP), F.lit(RISK_TIERS[2]))
             .otherwise(F.lit(RISK_TIERS[3])))
    return trucks.select("device_id", tier.alias("risk_level"))


def risk_tier_counts(levels: DataFrame) -> DataFrame:
    """Trucks per tier, always four rows (0 for an empty tier), from one global aggregate."""
    counts = levels.agg(*[F.count_if(F.col("risk_level") == F.lit(t)).alias(t) for t in RISK_TIERS])
    pairs = ", ".join(f"'{t}', `{t}`" for t in RISK_TIERS)
    return counts.selectExpr(f"stack({len(RISK_TIERS)}, {pairs}) as (risk_level, trucks)")


def filter_by_status(spoil: DataFrame, status: str | None = SPOILED) -> DataFrame:
    """All trucks (status None), or only those with the given status."""
    return spoil if status is None else spoil.where(F.col("status") == F.lit(status))


def _status_counts(spoil: DataFrame) -> dict:
    return {
        "spoiled": F.count_if(F.col("status") == F.lit(SPOILED)),
        "safe": F.count_if(F.col("status") == F.lit(SAFE)),
        "all": F.count(F.lit(1)),
        "loss": F.sum(F.when(F.col("status") == F.lit(SPOILED), F.col("financial_loss"))),
    }


def _rate(spoiled, total):
    return F.coalesce(F.try_divide(spoiled.cast("double"), total.cast("double")), F.lit(0.0)) * F.lit(100.0)


def total_financial_risk(spoil: DataFrame) -> DataFrame:
    c = _status_counts(spoil)
    return spoil.agg(F.coalesce(c["loss"], F.lit(0.0)).alias("total_financial_risk"))


def spoiled_count(spoil: DataFrame) -> DataFrame:
    return spoil.agg(_status_counts(spoil)["spoiled"].alias("spoiled_trucks"))


def safe_count(spoil: DataFrame) -> DataFrame:
    return spoil.agg(_status_counts(spoil)["safe"].alias("safe_trucks"))


def spoilage_rate(spoil: DataFrame) -> DataFrame:
    c = _status_counts(spoil)
    return spoil.agg(_rate(c["spoiled"], c["all"]).alias("spoilage_rate_pct"))


def spoilage_rate_alert(spoil: DataFrame, threshold_pct: float) -> DataFrame:
    """Spoilage rate with an alert when it is strictly above ``threshold_pct``."""
    return (spoilage_rate(spoil)
            .withColumn("threshold_pct", F.lit(float(threshold_pct)))
            .withColumn("alert", F.col("spoilage_rate_pct") > F.col("threshold_pct")))


def avg_temp_variance(stats: DataFrame) -> DataFrame:
    """Unweighted mean over trucks of their temperature variance (filled zeros included)."""
    return stats.agg(F.avg("temp_variance").alias("avg_temp_variance"))


def truck_temp_variance(stats: DataFrame, device_id: str | None = None) -> DataFrame:
    """Variance of one truck (or every truck when ``device_id`` is None)."""
    rows = stats if device_id is None else stats.where(F.col("device_id") == F.lit(device_id))
    return rows.select("device_id", F.col("temp_variance"))


def kpi_card(trucks: DataFrame) -> DataFrame:
    """The KPI row: loss, spoiled and safe trucks, spoilage rate and mean variance."""
    c = _status_counts(trucks)
    return trucks.agg(F.coalesce(c["loss"], F.lit(0.0)).alias("total_financial_risk"),
                 c["spoiled"].alias("spoiled_trucks"),
                 c["safe"].alias("safe_trucks"),
                 _rate(c["spoiled"], c["all"]).alias("spoilage_rate_pct"),
                 F.avg("temp_variance").alias("avg_temp_variance"))


def status_color(spoil: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Status colour of each selection (group of ``by``, or all trucks).

    Red if every selected truck is spoiled, green if every one is safe, grey
    if both occur or the selection is empty.
    """
    grouped = spoil.groupBy(*by) if by else spoil.groupBy()
    return grouped.agg(selected_value(F.col("status")).alias("selected_status")).select(
        *(by or []),
        "selected_status",
        F.when(F.col("selected_status") == F.lit(SPOILED), F.lit(COLOR_SPOILED))
         .when(F.col("selected_status") == F.lit(SAFE), F.lit(COLOR_SAFE))
         .otherwise(F.lit(COLOR_MIXED)).alias("color"))


def fleet_status_color(spoil: DataFrame) -> DataFrame:
    """Status colour with the whole fleet selected."""
    return status_color(spoil)


def group_map_color(trucks: DataFrame, by: list[str]) -> DataFrame:
    """Map colour of each group of trucks: red when the group's single status is SPOILED,
    else orange when the mean of the trucks' mean temperatures is above 6.0, else green."""
    agg = trucks.groupBy(*by).agg(selected_value(F.col("status")).alias("_status"),
                                  F.avg("avg_temp").alias("_avg_temp"))
    return agg.select(*by, map_color(F.col("_status"), F.col("_avg_temp")).alias("color"))


def status_color_by_group(spoil: DataFrame, trucks: DataFrame, groupings: tuple[str, ...] = ("cargo_type", "region", "route")) -> DataFrame:
    """The status colour of every group of trucks, for each grouping of the register.

    Trucks count that have a verdict, a register entry or both; those without a value form the group null.
    """
    known = spoil.select("device_id", "status").join(trucks.select("device_id", *groupings), "device_id", "full")
    groups = known.select("status", F.explode(F.array(*(
        F.struct(F.lit(g).alias("grouping"), F.col(g).alias("group_value")) for g in groupings))).alias("g")).select("g.*", "status")
    return status_color(groups, ["grouping", "group_value"])
