"""Fleet reports beyond the original dashboard: timelines, breaches, hazards, groups and model checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.operators import bridge, hazards, kpis, marts, scoring, timeline
from coldtrace.plans.marts import SPOILAGE_RESULTS_SQL
from coldtrace.session import new_run_dir
from coldtrace.sinks.files import replace_table
from coldtrace.sources import messages as msg
from coldtrace.sources.staging import realigned_lines
from coldtrace.sources.tables import read_table

SHOCK_TIMELINE_SQL = """
WITH s AS (SELECT device_id, "timestamp", count(*) AS shocks FROM telemetry
           WHERE contains(lower(ml_shock_prediction), 'true') AND device_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL)
SELECT *, sum(shocks) OVER (PARTITION BY device_id ORDER BY "timestamp")::BIGINT AS running_shocks FROM s"""

TEMPERATURE_BREACH_LOG_SQL = r"""
WITH r AS (SELECT device_id, try_cast(regexp_replace(ingested_at, 'Z$', '') AS TIMESTAMP) AS moment, temp_c FROM telemetry
           WHERE regexp_full_match(ingested_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
             AND device_id IS NOT NULL AND lower(temp_c::VARCHAR) NOT LIKE '%nan'),
i AS (SELECT device_id, moment, count(*) FILTER (WHERE temp_c > 8) AS warm, max(temp_c) AS peak FROM r WHERE moment IS NOT NULL GROUP BY ALL),
g AS (SELECT *, count(*) FILTER (WHERE warm = 0) OVER (PARTITION BY device_id ORDER BY moment) AS cool FROM i)
SELECT device_id, min(moment) AS started_at, max(moment) AS ended_at, (epoch_us(max(moment)) - epoch_us(min(moment))) / 1e6 AS duration_s,
       max(peak) AS peak_temp, sum(warm)::BIGINT AS readings
FROM g WHERE warm > 0 GROUP BY device_id, cool"""

ROAD_HAZARD_MAP_SQL = """
WITH r AS (SELECT *, coalesce(contains(lower(ml_shock_prediction), 'true'), false) AS shock,
                  coalesce(ml_road_surface IN ('Severe', 'pothole'), false) AS bad FROM telemetry
           WHERE isfinite(latitude) AND isfinite(longitude) AND NOT (latitude = 0 AND longitude = 0))
SELECT floor(latitude * 128)::BIGINT AS cell_lat, floor(longitude * 128)::BIGINT AS cell_lon, count(*) AS readings,
       count(DISTINCT device_id) AS trucks, count(*) FILTER (WHERE shock) AS shocks, count(*) FILTER (WHERE bad) AS severe,
       count(*) FILTER (WHERE shock OR bad) / count(*) AS hazard_share
FROM r GROUP BY 1, 2"""

STATUS_COLOR_BY_GROUP_SQL = f"""
WITH t AS (SELECT s.status, r.cargo_type, r.region, r.route FROM ({SPOILAGE_RESULTS_SQL}) s FULL JOIN trucks r ON s.device_id = r.device_id),
g AS (SELECT 'cargo_type' AS "grouping", cargo_type AS group_value, status FROM t UNION ALL
      SELECT 'region', region, status FROM t UNION ALL SELECT 'route', route, status FROM t),
c AS (SELECT "grouping", group_value, CASE WHEN min(status) = max(status) THEN min(status) END AS selected_status FROM g GROUP BY ALL)
SELECT *, CASE selected_status WHEN 'SPOILED' THEN '#E74C3C' WHEN 'SAFE' THEN '#27AE60' ELSE '#95A5A6' END AS color FROM c"""


def shock_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each truck's shock readings over device time with their running count."""
    return timeline.shock_timeline(read_table(spark, tables_dir, "telemetry"))


def temperature_breach_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each truck's cargo was above 8 °C, for how long and how warm it got."""
    return timeline.temperature_breaches(read_table(spark, tables_dir, "telemetry"))


def road_hazard_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shocks and severe surfaces per map cell over the whole fleet."""
    return hazards.road_hazards(read_table(spark, tables_dir, "telemetry"))


def status_color_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status colour per cargo type, region and route."""
    return kpis.status_color_by_group(marts.spoilage_results(read_table(spark, tables_dir, "telemetry")),
                                      read_table(spark, tables_dir, "trucks"))


def recover_misordered_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines bound by their file's own header where it has one, so that no reading is in shifted columns."""
    return realigned_lines(read_table(spark, tables_dir, "staging_lines"))


def evaluate_edge_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the three shipped trees on the labelled training sets."""
    road = reduce(lambda chain, i: chain.when(F.col("road_surface") == scoring.ROAD_LABELS[i], i), range(3), F)
    judged = (
        ("shock", "target_shock", scoring.score_shock, F.col("is_shock").cast("int")),
        ("road", "target_road", scoring.classify_road, road),
        ("spoilage", "target_spoilage", scoring.detect_spoilage, F.col("is_spoil").cast("int")))
    counts = [judge(read_table(spark, tables_dir, f"{model}_training")).groupBy(F.col(target).cast("int").alias("target"), prediction.alias("prediction"))
              .agg(F.count(F.lit(1)).alias("samples")).select(F.lit(model).alias("model"), "*") for model, target, judge, prediction in judged]
    every = reduce(DataFrame.union, counts)
    of_target = every.groupBy("model", F.col("target").alias("_target")).agg(F.sum("samples").alias("_all")).withColumnRenamed("model", "_model")
    return every.join(of_target, (F.col("model") == F.col("_model")) & F.col("target").eqNullSafe(F.col("_target"))).select(
        "model", "target", "prediction", "samples", (F.col("samples") / F.col("_all")).alias("share_of_target"))


def verdicts_from_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From landed messages to each truck's verdict and loss; a message that is delivered again counts once.

    Stores the readings as the fact table and both per-truck tables. All three are replaced
    whole, so a rerun over the same messages changes nothing.
    """
    target = out_dir or new_run_dir(spark, "verdicts")
    delivered = msg.read_messages(read_table(spark, tables_dir, "messages")).groupBy("topic", "payload").agg(
        F.min("arrived_at").alias("arrived_at"), F.max("arrived_at").alias("last_arrived_at"), F.count(F.lit(1)).alias("deliveries"))
    readings = bridge.extract_telemetry(msg.parse_messages(delivered), "lenient", keep=("last_arrived_at", "deliveries"))
    facts = replace_table(bridge.as_telemetry(readings), f"{target}/telemetry.parquet")
    replace_table(marts.device_statistics(facts), f"{target}/device_statistics.parquet")
    verdicts = replace_table(marts.spoilage_results(facts), f"{target}/spoilage_results.parquet")
    arrivals = facts.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("deliveries").alias("deliveries"),
        F.min("first_arrived_at").alias("first_seen"), F.max("last_arrived_at").alias("last_seen"))
    return verdicts.join(arrivals, "device_id").select(
        "device_id", "readings", "deliveries", "max_temp", "total_shocks", "spoilage_reason", "status", "financial_loss", "first_seen", "last_seen")
