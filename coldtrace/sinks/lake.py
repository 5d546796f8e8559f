"""Maintenance of the device-partitioned lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.schemas import STAGING_COLUMNS
from coldtrace.session import apply_settings
from coldtrace.sinks.files import MANY_FOLDERS
from coldtrace.sources.tables import read_lake

TARGET_FILE_BYTES = 128 << 20
COMPACTED = -1  # batch id of merged files; batches written later keep their own


def lake_files(lake: DataFrame) -> DataFrame:
    """Rows, data files and bytes per truck of a lake read with ``read_lake``."""
    files = lake.select("device_id", "_metadata.file_path", "_metadata.file_size").groupBy("device_id", "file_path", "file_size").count()
    return files.groupBy("device_id").agg(F.sum("count").alias("row_count"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def compact_lake(spark, path: str, target: str, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Write the lake at ``path`` to the new folder ``target`` with as few files as ``file_bytes`` allows.

    The old lake stays as it is, so a run that fails loses and repeats nothing: readers
    and the worker move to ``target`` once this returns. A truck gets one file for each
    started ``file_bytes``, and never more than it had. Returns ``device_id``,
    ``row_count``, ``files_before`` and ``files_after``.
    """
    apply_settings(spark)
    lake = read_lake(spark, path)
    before = lake_files(lake).persist()  # a row for each truck, used before and after the merge
    wanted = before.select(F.col("device_id").alias("_device"), F.least("files", F.ceil(F.col("bytes") / file_bytes)).alias("_files"))
    rows = lake.withColumn("_row", F.monotonically_increasing_id()).join(wanted, F.col("device_id").eqNullSafe(F.col("_device")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.withColumn("_file", F.pmod("_row", "_files")).repartition(parts, "device_id", "_file")
     .select(*STAGING_COLUMNS, F.lit(COMPACTED).cast("long").alias("batch_id"))
     .write.options(**MANY_FOLDERS).partitionBy("device_id", "batch_id").parquet(target))
    after = lake_files(read_lake(spark, target)).select(F.col("device_id").alias("_device"), F.col("files").alias("files_after"))
    return before.join(after, F.col("device_id").eqNullSafe(F.col("_device"))).select(
        "device_id", "row_count", F.col("files").alias("files_before"), "files_after")
