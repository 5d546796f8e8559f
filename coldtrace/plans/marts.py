"""Per-truck table refreshes: device statistics, spoilage verdicts and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrace.operators import marts
from coldtrace.session import new_run_dir
from coldtrace.sinks.files import replace_table
from coldtrace.sources.tables import read_table

# Shared SQL fragments: NaN temperature as null and the lenient shock flag.
_TEMP = "CASE WHEN lower(temp_c::VARCHAR) LIKE '%nan' THEN NULL ELSE temp_c END"
_LENIENT_SHOCK = "coalesce(contains(lower(ml_shock_prediction), 'true'), false)"

DEVICE_STATISTICS_SQL = f"""
SELECT device_id,
       count(*)::BIGINT AS reading_count,
       coalesce(avg({_TEMP}), 0.0) AS avg_temp,
       coalesce(var_samp({_TEMP}), 0.0) AS temp_variance,
       count(*) FILTER (WHERE {_LENIENT_SHOCK})::BIGINT AS shock_events,
       coalesce(avg(latitude), 0.0) AS avg_latitude,
       coalesce(avg(longitude), 0.0) AS avg_longitude,
       max(ingested_at) AS last_seen
FROM telemetry WHERE device_id IS NOT NULL GROUP BY device_id
"""

SPOILAGE_RESULTS_SQL = f"""
WITH a AS (
  SELECT device_id, max({_TEMP}) AS max_temp,
         count(*) FILTER (WHERE {_LENIENT_SHOCK})::BIGINT AS total_shocks
  FROM telemetry WHERE device_id IS NOT NULL GROUP BY device_id)
SELECT device_id, max_temp, total_shocks,
       CASE WHEN coalesce(max_temp > 8.0, false) OR total_shocks > 0 THEN 'Critical Breach' ELSE 'None' END AS spoilage_reason,
       CASE WHEN coalesce(max_temp > 8.0, false) OR total_shocks > 0 THEN 'SPOILED' ELSE 'SAFE' END AS status,
       CASE WHEN coalesce(max_temp > 8.0, false) OR total_shocks > 0 THEN 50000.0::DOUBLE ELSE 0.0::DOUBLE END AS financial_loss
FROM a
"""

DEVICE_EXTREMES_SQL = f"""
SELECT device_id, max({_TEMP}) AS max_temp,
       count(*) FILTER (WHERE {_LENIENT_SHOCK})::BIGINT AS total_shocks
FROM telemetry WHERE device_id IS NOT NULL GROUP BY device_id
"""

TEMP_STD_DEV_SQL = f"""
SELECT device_id, coalesce(stddev_samp({_TEMP}), 0.0) AS temp_std_dev
FROM telemetry WHERE device_id IS NOT NULL GROUP BY device_id
"""

SPOILAGE_RESULTS_DETAILED_SQL = f"""
WITH a AS (
  SELECT device_id, max({_TEMP}) AS max_temp,
         count(*) FILTER (WHERE {_LENIENT_SHOCK})::BIGINT AS total_shocks,
         count(*) FILTER (WHERE coalesce({_TEMP} > 8.0, false) OR {_LENIENT_SHOCK})::BIGINT AS spoilage_count
  FROM telemetry WHERE device_id IS NOT NULL GROUP BY device_id),
r AS (
  SELECT *, coalesce(max_temp > 8.0, false) AS tb, total_shocks > 0 AS sh FROM a)
SELECT device_id, max_temp, total_shocks,
       CASE WHEN tb AND sh THEN 'Temperature Breach, Shock Event' WHEN tb THEN 'Temperature Breach'
            WHEN sh THEN 'Shock Event' ELSE 'None' END AS spoilage_reason,
       CASE WHEN tb OR sh THEN 'SPOILED' ELSE 'SAFE' END AS status,
       CASE WHEN tb OR sh THEN 50000.0::DOUBLE ELSE 0.0::DOUBLE END AS financial_loss,
       spoilage_count
FROM r
"""


def refresh_device_statistics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild ``device_statistics`` from the whole telemetry history and replace the stored table."""
    stats = marts.device_statistics(read_table(spark, tables_dir, "telemetry"))
    target = out_dir or new_run_dir(spark, "device_statistics")
    return replace_table(stats, f"{target}/device_statistics.parquet")


def refresh_spoilage_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild ``spoilage_results`` (verdict and loss per truck) and replace the stored table."""
    spoil = marts.spoilage_results(read_table(spark, tables_dir, "telemetry"))
    target = out_dir or new_run_dir(spark, "spoilage_results")
    return replace_table(spoil, f"{target}/spoilage_results.parquet")


def device_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time maximum temperature and shock count per truck, without null filling."""
    return marts.device_extremes(read_table(spark, tables_dir, "telemetry"))


def temp_std_dev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-truck sample standard deviation of temperature."""
    return marts.temp_std_dev(read_table(spark, tables_dir, "telemetry"))


def spoilage_results_detailed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-truck verdict naming the rules that fired, with the count of triggering readings."""
    return marts.spoilage_results_detailed(read_table(spark, tables_dir, "telemetry"))
