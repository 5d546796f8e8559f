"""Alerts for silent trucks, and the message feed without redeliveries.

Both carry a small table from batch to batch. It alternates between two slots, so a
batch repeated after a failure finds what its predecessor left, and writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.functions.text import TELEMETRY_TOPIC_PREFIX
from coldtrace.operators.coverage import arrivals, merge_stretches, silences, stretches_of
from coldtrace.operators.sequences import throttle_scattered
from coldtrace.schemas import MESSAGES, TELEMETRY
from coldtrace.session import new_run_dir
from coldtrace.sources.messages import read_messages
from coldtrace.sources.tables import read_or_empty
from coldtrace.streaming.common import batch_folder, read_batches, run_to_end, start, table_stream

STRETCH_SCHEMA = "device_id string, first timestamp, last timestamp"
SILENCE_SCHEMA = "device_id string, silent_since timestamp, alert_at timestamp, resumed_at timestamp"
PASSED_SCHEMA = "device_id string, uptime_ms long"

REDELIVERY_US = 600_000_000  # 10 minutes
_HOUR_US = 3_600_000_000


def _kept(spark: SparkSession, out_dir: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before ``batch_id`` left; nothing before the first."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/kept/slot={(batch_id - 1) % 2}")


def _keep(rows: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    path = f"{out_dir}/kept/slot={batch_id % 2}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def start_silence_alerts(telemetry: DataFrame, out_dir: str, trigger: str | None = None):
    """Start the alerts over a telemetry stream.

    Kept are each truck's stretches without a silence, one row for every silence so far: a
    late row can then still end or split one. Each batch writes the alerts it raises
    and those it completes with the time at which the truck reported again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        before = _kept(batch.sparkSession, out_dir, batch_id, STRETCH_SCHEMA)
        after = _keep(merge_stretches(before.union(stretches_of(arrivals(batch)))), out_dir, batch_id)
        silences(after).exceptAll(silences(before)).write.mode("overwrite").parquet(batch_folder(f"{out_dir}/alerts", batch_id))
        silences(after).write.mode("overwrite").parquet(f"{out_dir}/silences/slot={batch_id % 2}")
        batch.sparkSession.range(1).select(F.lit(batch_id).alias("batch")).write.mode("overwrite").parquet(f"{out_dir}/newest")

    return start(telemetry.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint"), trigger)


def current_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """All silences as of the newest batch: ``resumed_at`` is null while a truck is silent."""
    newest = read_or_empty(spark, f"{out_dir}/newest", "batch int").first()
    return read_or_empty(spark, f"{out_dir}/silences/slot={newest.batch % 2 if newest else 0}", SILENCE_SCHEMA)


def silent_trucks(spark: SparkSession, tables_dir: str, out_dir: str | None = None, trigger: str | None = None) -> DataFrame:
    """When trucks sent nothing for ten minutes, and when they reported again; running on, or up to the newest telemetry."""
    target = out_dir or new_run_dir(spark, "silent_trucks")
    query = start_silence_alerts(table_stream(spark, tables_dir, "telemetry", TELEMETRY), target, trigger)
    if trigger:
        return query
    run_to_end(query)
    return current_silences(spark, target)


def start_messages_once(messages: DataFrame, out_dir: str, trigger: str | None = None):
    """Start the feed of telemetry messages that leaves out what was passed on within the last 10 minutes.

    Messages come in order of arrival, or in any order within a batch. Kept is when a
    message last passed, and only for those 10 minutes.
    """
    message = F.sha2(F.concat_ws("\n", F.length("topic").cast("string"), "topic", "payload"), 256)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = read_messages(batch).select("topic", "payload", "arrived_at", message.alias("device_id"), F.unix_micros("arrived_at").alias("uptime_ms"))
        before = _kept(batch.sparkSession, out_dir, batch_id, PASSED_SCHEMA)
        # The throttle of a truck's readings, with messages for trucks and microseconds for milliseconds.
        times = before.union(rows.select("device_id", "uptime_ms")).withColumn("boot_no", F.lit(0))
        slot = f"{out_dir}/passed/slot={batch_id % 2}"
        throttle_scattered(times, REDELIVERY_US + 1, _HOUR_US).select("device_id", "uptime_ms").write.mode("overwrite").parquet(slot)
        passed = batch.sparkSession.read.schema(PASSED_SCHEMA).parquet(slot)
        recent = F.col("uptime_ms") >= times.agg(F.max("uptime_ms")).scalar() - REDELIVERY_US
        fresh = passed.join(before, ["device_id", "uptime_ms"], "left_anti")
        rows.join(fresh, ["device_id", "uptime_ms"], "left_semi").select(*MESSAGES.names).distinct().write.mode("overwrite").parquet(
            batch_folder(f"{out_dir}/messages", batch_id))
        _keep(passed.where(recent), out_dir, batch_id)

    return start(messages.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint"), trigger)


def stream_messages_once(spark: SparkSession, tables_dir: str, out_dir: str | None = None, trigger: str | None = None) -> DataFrame:
    """Telemetry messages without redeliveries up to 10 minutes after one that was passed on."""
    target = out_dir or new_run_dir(spark, "messages_once")
    query = start_messages_once(table_stream(spark, tables_dir, "messages", MESSAGES), target, trigger)
    if trigger:
        return query
    run_to_end(query)
    return read_batches(spark, f"{target}/messages", MESSAGES)
