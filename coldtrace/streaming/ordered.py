"""Shock latch and publish throttle on a stream of raw samples.

Each micro-batch goes through the batch operators, which cut boots into short
chunks, so no task holds more than one chunk of a busy truck. What a batch
leaves to the next is one row per truck: the latch, or the last sample sent, of
its newest boot. Stream equals batch when each truck's samples arrive in
``(boot_no, uptime_ms)`` order, as devices send them.

These rows alternate between two slots: batch *k* reads slot (k - 1) mod 2 and
overwrites slot k mod 2, so a batch that is replayed finds its predecessor's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from coldtrace.operators.sequences import shock_latch, throttle
from coldtrace.schemas import SAMPLES
from coldtrace.session import new_run_dir
from coldtrace.sinks.files import replace_table
from coldtrace.streaming.common import batch_folder, read_batches, run_to_end, start, table_stream

_KEY = ("device_id", "boot_no", "uptime_ms")
LATCHED = StructType([*(SAMPLES[c] for c in _KEY), StructField("is_shock", BooleanType()), StructField("latched", BooleanType())])
PUBLISHED = StructType([SAMPLES[c] for c in (*_KEY, "temp_c", "humidity", "latitude", "longitude")])


def _start_ordered(samples: DataFrame, out_dir: str, name: str, schema: StructType, state: list[str],
                   operator: Callable[[DataFrame, DataFrame], DataFrame], trigger: str | None):
    """Store ``operator(batch, state so far)`` per batch; the state is the ``state`` columns of each truck's newest result row."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = StructType([schema["device_id"], *(schema[c] for c in state)])
        slot = lambda number: f"{out_dir}/state/slot={number % 2}"
        entering = spark.read.schema(kept).parquet(slot(batch_id - 1)) if batch_id else spark.createDataFrame([], kept)
        replace_table(operator(batch, entering).select(*schema.names), batch_folder(f"{out_dir}/{name}", batch_id))
        done = spark.read.schema(schema).parquet(batch_folder(f"{out_dir}/{name}", batch_id))
        newest = entering.union(done.select(*kept.names)).groupBy("device_id").agg(F.max(F.struct(*state)).alias("newest"))
        replace_table(newest.select("device_id", "newest.*"), slot(batch_id))

    return start(samples.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint"), trigger)


def start_shock_latch(samples: DataFrame, out_dir: str, trigger: str | None = None):
    return _start_ordered(samples, out_dir, "latched", LATCHED, ["boot_no", "uptime_ms", "latched"],
                          lambda batch, entering: shock_latch(batch, entering=entering), trigger)


def start_throttle(samples: DataFrame, out_dir: str, trigger: str | None = None):
    return _start_ordered(samples, out_dir, "published", PUBLISHED, ["boot_no", "uptime_ms"],
                          lambda batch, entering: throttle(batch, entering=entering), trigger)


def stream_shock_latch(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       trigger: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed display latch; returns every latched sample written."""
    target = out_dir or new_run_dir(spark, "stream_shock_latch")
    source = table_stream(spark, tables_dir, "samples", SAMPLES, max_files_per_trigger)
    query = start_shock_latch(source, target, trigger)
    if trigger:
        return query
    run_to_end(query)
    return read_batches(spark, f"{target}/latched", LATCHED)


def stream_throttle_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             trigger: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streamed publish throttle; returns every published sample written."""
    target = out_dir or new_run_dir(spark, "stream_throttle")
    source = table_stream(spark, tables_dir, "samples", SAMPLES, max_files_per_trigger)
    query = start_throttle(source, target, trigger)
    if trigger:
        return query
    run_to_end(query)
    return read_batches(spark, f"{target}/published", PUBLISHED)
