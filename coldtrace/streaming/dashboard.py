"""Dashboard refresh driven by the telemetry stream instead of polling.

Each micro-batch is summarised (``coldtrace.operators.rollups``), merged into
the summaries kept so far, and every view is finished from the merged
summaries, so a refresh costs O(batch + state), not a scan of the history.
The timeline view, which is every row, is appended one folder per batch id.
Position views come from a snapshot of the latest positions, into which each
refresh merges only the position files that are new since the last one.

The summaries alternate between two slots: batch *k* reads slot (k - 1) mod 2
and overwrites slot k mod 2, so a replayed batch rebuilds the same state from
an intact predecessor.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.operators import dashboard, latest, rollups
from coldtrace.operators.views import stored_view_counts
from coldtrace.schemas import LOCATION_LOG, TELEMETRY
from coldtrace.session import new_run_dir
from coldtrace.sinks.files import batch_folder, replace_table
from coldtrace.streaming.common import run_to_end, start, table_stream
from coldtrace.streaming.latest import current_snapshot, expand_snapshot, start_latest_positions


def _slot(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/state/slot={batch_id % 2}"


def _empty_state(spark: SparkSession) -> dict[str, DataFrame]:
    return rollups.rollup(spark.createDataFrame([], TELEMETRY))


def read_state(spark: SparkSession, slot: str) -> tuple[int, dict[str, DataFrame]] | None:
    """(batch id, summaries) stored in a slot, or None when the slot is empty."""
    try:
        batch_id = spark.read.parquet(f"{slot}/_batch").first()["batch_id"]
    except AnalysisException:
        return None
    template = _empty_state(spark)
    return batch_id, {name: spark.read.schema(template[name].schema).parquet(f"{slot}/{name}")
                      for name in rollups.ROLLUPS}


def write_views(spark: SparkSession, state: dict[str, DataFrame], positions: DataFrame, views_dir: str) -> None:
    finished = rollups.views(state)
    readings = rollups.expand_latest_readings(state["latest_readings"])
    # The latest of the latest positions are the same.
    positions = replace_table(positions, f"{views_dir}/latest_positions")
    finished["gps_ticker"] = latest.gps_ticker(positions)
    finished["fleet_map"] = latest.fleet_map_from_readings(positions, readings)
    for name, view in finished.items():
        view.write.mode("overwrite").parquet(f"{views_dir}/{name}")


def start_dashboard(telemetry: DataFrame, tables_dir: str, out_dir: str, trigger: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored_batch = batch_folder(f"{out_dir}/batches", batch_id)
        batch.write.mode("overwrite").parquet(stored_batch)
        rows = spark.read.parquet(stored_batch)
        dashboard.temperature_timeline(rows).write.mode("overwrite").parquet(
            batch_folder(f"{out_dir}/views/temperature_timeline", batch_id))
        if batch_id == 0:
            prev_state = _empty_state(spark)
        else:
            previous = read_state(spark, _slot(out_dir, batch_id - 1))
            if previous is None or previous[0] != batch_id - 1:
                raise RuntimeError(f"dashboard state of batch {batch_id - 1} is missing under {out_dir}")
            prev_state = previous[1]
        merged = rollups.merge(prev_state, rollups.rollup(rows))
        slot = _slot(out_dir, batch_id)
        for name, part in merged.items():
            part.write.mode("overwrite").parquet(f"{slot}/{name}")
        spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")) \
            .write.mode("overwrite").parquet(f"{slot}/_batch")
        _, state = read_state(spark, slot)
        locations = table_stream(spark, tables_dir, "location_log", LOCATION_LOG)
        run_to_end(start_latest_positions(locations, f"{out_dir}/positions"))
        write_views(spark, state, expand_snapshot(current_snapshot(spark, f"{out_dir}/positions")), f"{out_dir}/views")

    writer = (telemetry.writeStream.foreachBatch(write)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return start(writer, trigger)


def stream_dashboard_views(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           trigger: str | None = None) -> DataFrame:
    """Run the stream-driven refresh; returns (view, row_count) of the views stored after the last batch."""
    target = out_dir or new_run_dir(spark, "stream_dashboard")
    query = start_dashboard(table_stream(spark, tables_dir, "telemetry", TELEMETRY), tables_dir, target, trigger)
    if trigger:
        return query
    run_to_end(query)
    return stored_view_counts(spark, f"{target}/views")
