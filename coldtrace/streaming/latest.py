"""Latest positions kept current as position rows stream in.

Streams allow no ranking window, so the latest rows live in a snapshot table:
each micro-batch merges the previous snapshot with its own rows, keeps the
rows at every truck's greatest time and writes the new snapshot. Identical
rows are stored once with a copy count, so a line logged many times costs one
snapshot row.

Snapshots alternate between two slots: batch *k* reads slot (k - 1) mod 2 and
overwrites slot k mod 2. A batch replayed after a failure therefore finds its
predecessor intact and rebuilds the same snapshot, and storage stays at two
snapshots however long the stream runs. Every snapshot row carries its batch
id, so the current snapshot is the slot with the larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.operators.copies import repeat_rows
from coldtrace.operators.latest import latest_rows, with_position_order
from coldtrace.schemas import LOCATION_LOG
from coldtrace.session import new_run_dir
from coldtrace.sources.tables import read_or_empty
from coldtrace.streaming.common import run_to_end, start, table_stream

_ROW = ["device_id", "latitude", "longitude", "timestamp"]
_SNAPSHOT_SCHEMA = ("device_id string, latitude double, longitude double, timestamp string, "
                    "_time struct<size:int,digits:string,micros:long>, "
                    "_copies long, _batch long")


def _slot(root: str, batch_id: int) -> str:
    return f"{root}/slot={batch_id % 2}"


def merge_latest(previous: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
    """The new snapshot: rows at each truck's greatest time over the previous snapshot and the batch."""
    fresh = (with_position_order(batch, "_time")
                  .where(F.col("_time").isNotNull())
                  .groupBy(*_ROW, "_time").agg(F.count(F.lit(1)).alias("_copies")))
    both = previous.drop("_batch").unionByName(fresh)
    best = latest_rows(both, "device_id", F.col("_time"))
    return (best.groupBy(*_ROW, "_time").agg(F.sum("_copies").cast("long").alias("_copies"))
                .withColumn("_batch", F.lit(batch_id).cast("long")))


def expand_snapshot(snapshot: DataFrame) -> DataFrame:
    """The latest rows with their repeats restored."""
    return repeat_rows(snapshot.select(*_ROW, "_copies"), "_copies")


def start_latest_positions(locations: DataFrame, out_dir: str, trigger: str | None = None):
    root = f"{out_dir}/snapshots"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A batch after the first has a snapshot before it; if that is gone, reading it fails the batch.
        previous = spark.read.schema(_SNAPSHOT_SCHEMA).parquet(_slot(root, batch_id - 1)) if batch_id > 0 else \
            spark.createDataFrame([], _SNAPSHOT_SCHEMA)
        snapshot = merge_latest(previous, batch, batch_id)
        snapshot.write.mode("overwrite").parquet(_slot(root, batch_id))

    writer = (locations.writeStream.foreachBatch(write)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    return start(writer, trigger)


def current_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest committed snapshot (empty before the first batch)."""
    root = f"{out_dir}/snapshots"
    slots = [read_or_empty(spark, f"{root}/slot={n}", _SNAPSHOT_SCHEMA) for n in (0, 1)]
    both = slots[0].unionByName(slots[1])
    newest = both.agg(F.max("_batch")).scalar()
    return both.where(F.col("_batch") == newest)


def stream_latest_positions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            trigger: str | None = None) -> DataFrame:
    """Streamed latest positions; returns the current latest rows, ties and repeats kept."""
    target = out_dir or new_run_dir(spark, "stream_latest_positions")
    query = start_latest_positions(table_stream(spark, tables_dir, "location_log", LOCATION_LOG), target, trigger)
    if trigger:
        return query
    run_to_end(query)
    return expand_snapshot(current_snapshot(spark, target))
