"""Continuous worker: each new staging file is bound, stamped and fanned out to all sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.plans.worker import batch_time_text, fan_out, stamp_processed_at
from coldtrace.schemas import STAGING_LINES, TELEMETRY
from coldtrace.session import new_run_dir
from coldtrace.sources.staging import parse_staging_lines
from coldtrace.streaming.common import WORKER_TRIGGER, read_batches, run_to_end, start, table_stream


def fan_out_batch(out_dir: str):
    """foreachBatch body: bind the lines, stamp one batch time, and write every sink for this batch id.

    See ``coldtrace.plans.worker.fan_out``: each sink holds one folder per
    batch id, so a retried batch overwrites instead of duplicating; all sinks
    are attempted and a failure fails the batch, so the retry fills the gap.
    """
    def write(lines: DataFrame, batch_id: int) -> None:
        fan_out(stamp_processed_at(parse_staging_lines(lines), batch_time_text()), out_dir, batch_id)
    return write


def staged_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of staged CSV files as lines: (file_name, line). Each file arrives whole in one batch."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def start_ingest(lines: DataFrame, out_dir: str, trigger: str | None = WORKER_TRIGGER):
    """Start the worker over a stream of staged lines (``file_name, line_no, line``)."""
    writer = (lines.writeStream.foreachBatch(fan_out_batch(out_dir))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return start(writer, trigger)


def stream_ingest_staging(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          trigger: str | None = None) -> DataFrame:
    """Run the worker over the staged lines; returns the fact table as appended."""
    target = out_dir or new_run_dir(spark, "stream_ingest")
    query = start_ingest(table_stream(spark, tables_dir, "staging_lines", STAGING_LINES), target, trigger)
    if trigger:
        return query
    run_to_end(query)
    return read_batches(spark, f"{target}/telemetry", TELEMETRY)


def ingest_staging_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One worker cycle: take in the staged lines that no earlier run into ``out_dir`` has, and stop.

    The checkpoint beside the sinks records what is done, so a rerun adds nothing and a run after a
    failure continues with the batch that failed. Returns the whole fact table.
    """
    return stream_ingest_staging(spark, tables_dir, out_dir or new_run_dir(spark, "worker"))
