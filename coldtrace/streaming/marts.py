"""Per-truck tables and fleet totals kept current as telemetry streams in.

The per-truck aggregation is a streaming aggregate with its state in the
checkpoint: one small buffer per truck (counts, sums, maxima), O(trucks)
however long the stream runs. Complete mode hands every micro-batch the whole
current table, which replaces the stored table. There is no watermark, so
late rows always count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.functions import exact_flag
from coldtrace.operators import marts
from coldtrace.schemas import TELEMETRY
from coldtrace.session import new_run_dir
from coldtrace.streaming.common import run_to_end, start, table_stream


def _replace(path: str, project):
    def write(table: DataFrame, batch_id: int) -> None:
        project(table).write.mode("overwrite").parquet(path)
    return write


def start_device_tables(telemetry: DataFrame, out_dir: str, trigger: str | None = None):
    """Keep ``device_statistics`` and ``spoilage_results`` current from one streaming aggregate."""
    agg = marts.device_aggregates(telemetry)

    def write(table: DataFrame, batch_id: int) -> None:
        # The current per-truck aggregates are stored once; both tables are projected from that copy.
        spark = table.sparkSession
        table.write.mode("overwrite").parquet(f"{out_dir}/aggregates")
        stored = spark.read.parquet(f"{out_dir}/aggregates")
        marts.statistics_from_aggregates(stored).write.mode("overwrite").parquet(f"{out_dir}/device_statistics")
        marts.spoilage_from_aggregates(stored).write.mode("overwrite").parquet(f"{out_dir}/spoilage_results")

    writer = (agg.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return start(writer, trigger)


def start_fleet_overview(telemetry: DataFrame, out_dir: str, trigger: str | None = None):
    """Keep the dashboard header totals current.

    Exact distinct counts are not available on streams, so the state is one
    row per device id (null included) with its flag counts; the totals are
    summed from that state after every batch.
    """
    per_device = (telemetry.groupBy("device_id")
                  .agg(F.count_if(exact_flag("ml_shock_prediction")).alias("shocks"),
                       F.count_if(exact_flag("ml_spoilage_risk")).alias("spoils")))

    def totals(table: DataFrame) -> DataFrame:
        return table.agg(F.count(F.lit(1)).alias("active_trucks"),
                         F.coalesce(F.sum("shocks"), F.lit(0)).cast("long").alias("total_shocks"),
                         F.coalesce(F.sum("spoils"), F.lit(0)).cast("long").alias("spoilage_alerts"))

    writer = (per_device.writeStream.outputMode("complete")
              .foreachBatch(_replace(f"{out_dir}/fleet_overview", totals))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return start(writer, trigger)


def _run(spark: SparkSession, tables_dir: str, out_dir: str | None, job: str, starter, trigger):
    target = out_dir or new_run_dir(spark, job)
    query = starter(table_stream(spark, tables_dir, "telemetry", TELEMETRY), target, trigger)
    if trigger:
        return query, target
    run_to_end(query)
    return None, target


def stream_device_statistics(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             trigger: str | None = None) -> DataFrame:
    """Streamed per-truck statistics; returns the stored table after the last batch."""
    query, target = _run(spark, tables_dir, out_dir, "stream_device_tables", start_device_tables, trigger)
    return query if query else spark.read.parquet(f"{target}/device_statistics")


def stream_spoilage_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            trigger: str | None = None) -> DataFrame:
    """Streamed per-truck spoilage verdicts; returns the stored table after the last batch."""
    query, target = _run(spark, tables_dir, out_dir, "stream_device_tables", start_device_tables, trigger)
    return query if query else spark.read.parquet(f"{target}/spoilage_results")


def stream_fleet_overview(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          trigger: str | None = None) -> DataFrame:
    """Streamed dashboard header totals; returns the stored row after the last batch."""
    query, target = _run(spark, tables_dir, out_dir, "stream_fleet_overview", start_fleet_overview, trigger)
    return query if query else spark.read.parquet(f"{target}/fleet_overview")
