"""Continuous bridge: landed messages -> staging and position logs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from coldtrace.operators.bridge import location_feed
from coldtrace.plans.bridge import bridge_rows, locations_from_rows
from coldtrace.schemas import BRIDGE_ROW, LOCATION_ROW, MESSAGES
from coldtrace.session import new_run_dir
from coldtrace.sinks.files import batch_folder, write_location_log, write_staging
from coldtrace.sources.messages import parse_messages, read_messages
from coldtrace.streaming.common import read_batches, run_to_end, start, table_stream


def bridge_batch_writer(out_dir: str):
    """foreachBatch body: typed rows first (Parquet), then both CSV logs from the stored rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed_path = batch_folder(f"{out_dir}/staged_rows", batch_id)
        bridge_rows(batch).write.mode("overwrite").parquet(typed_path)
        stored = spark.read.parquet(typed_path)
        write_staging(stored, f"{out_dir}/staging", batch_id)
        write_location_log(locations_from_rows(stored), f"{out_dir}/location_log", batch_id)
    return write


def start_bridge(messages: DataFrame, out_dir: str, trigger: str | None = None):
    """Start the bridge stream over a streaming messages frame."""
    writer = (messages.writeStream.foreachBatch(bridge_batch_writer(out_dir))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return start(writer, trigger)


def stream_bridge(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  trigger: str | None = None) -> DataFrame:
    """Run the bridge over the landed messages; returns every staged row written so far."""
    target = out_dir or new_run_dir(spark, "stream_bridge")
    query = start_bridge(table_stream(spark, tables_dir, "messages", MESSAGES), target, trigger)
    if trigger:
        return query
    run_to_end(query)
    return read_batches(spark, f"{target}/staged_rows", BRIDGE_ROW)


def bridge_ingest_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in the landed messages that no earlier run into ``out_dir`` has, and stop.

    Typed rows, staging log and position log get the same messages; a rerun repeats none. Returns all typed rows.
    """
    return stream_bridge(spark, tables_dir, out_dir or new_run_dir(spark, "bridge"))


def start_location_feed(messages: DataFrame, out_dir: str, source: str = "messages", trigger: str | None = None):
    """Start the position feed: typed rows first (Parquet), then the CSV log from the stored rows.

    Each ``source`` has its own checkpoint and its own part of the log.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        path = batch_folder(f"{out_dir}/rows/source={source}", batch_id)
        location_feed(parse_messages(read_messages(batch))).write.mode("overwrite").parquet(path)
        write_location_log(batch.sparkSession.read.parquet(path), f"{out_dir}/location_log/source={source}", batch_id)

    return start(messages.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint/{source}"), trigger)


def bridge_location_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the position row of every accepted message to the position log, and return all rows that the log has.

    A rerun into the same folder keeps what is there and adds messages that no earlier run over these tables had.
    """
    target = out_dir or new_run_dir(spark, "locations")
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    run_to_end(start_location_feed(table_stream(spark, tables_dir, "messages", MESSAGES), target, source))
    return read_batches(spark, f"{target}/rows", LOCATION_ROW)
