"""File sinks.

Every sink is a plain DataFrame write. A batch that is appended has a folder of
its own, named by its batch id, and writing the batch again replaces that folder,
so a retry repeats no row. Jobs that fan one batch out to several sinks write the
fact table first and feed the other sinks from what was written, so every sink
gets exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.functions.time import utc_micros_text
from coldtrace.schemas import STAGING_COLUMNS


# Text is written as it came, blanks at its ends included.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _csv_text(df: DataFrame) -> DataFrame:
    """Cast every column to text so booleans and numbers are written as Spark prints them."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def batch_folder(root: str, batch_id: int) -> str:
    """The output folder of one batch under ``root``."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_staging(rows: DataFrame, root: str, batch_id: int) -> None:
    """Staging log: the ten bridge columns as headerless CSV."""
    cols = ["device_id", "temp_c", "humidity", "is_shock", "road_surface", "is_spoil",
            "latitude", "longitude", "timestamp", "ingested_at"]
    out = rows.select(*cols).withColumn("ingested_at", utc_micros_text("ingested_at"))
    _csv_text(out).write.mode("overwrite").options(**_KEEP_SPACES).csv(batch_folder(root, batch_id))


def write_location_log(rows: DataFrame, root: str, batch_id: int) -> None:
    """Position log: device, latitude, longitude and arrival time text, headerless CSV."""
    _csv_text(rows.select("device_id", "latitude", "longitude", "arrived_text")).write.mode("overwrite") \
        .options(**_KEEP_SPACES).csv(batch_folder(root, batch_id))


def append_telemetry(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Append a batch to the telemetry fact table and return it as stored."""
    path = batch_folder(root, batch_id)
    batch.write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


def append_master_log(batch: DataFrame, root: str, batch_id: int) -> None:
    """Append to the CSV archive; every part file carries the header line."""
    batch.write.mode("overwrite").option("header", True).csv(batch_folder(root, batch_id))


def export_documents(batch: DataFrame, root: str, batch_id: int) -> None:
    """One JSON document per row, null fields written out; an empty batch writes nothing.

    The emptiness test reads at most one row.
    """
    if not batch.isEmpty():
        batch.write.mode("overwrite").option("ignoreNullFields", False).json(batch_folder(root, batch_id))


# Target rows per lake file when a truck's batch is split across files.
LAKE_ROWS_PER_FILE = 5_000_000


def lake_layout(batch: DataFrame, rows_per_file: int = LAKE_ROWS_PER_FILE) -> DataFrame:
    """The ten staging columns, hash-partitioned by (device_id, salt) for a device-partitioned write.

    Each truck gets ``ceil(rows / rows_per_file)`` salt values, from a per-truck
    count that combines map-side; rows are spread over them by row id, so a
    truck holding a large share of the batch is written by several tasks while
    a small truck stays in one file. Repeated rows get different ids and are
    spread too. The per-truck counts are one row per truck; adaptive execution
    broadcasts them when small and falls back to a shuffle join otherwise.
    """
    cols = [F.col(c) for c in STAGING_COLUMNS]
    rows = batch.select(*cols).withColumn("_row", F.monotonically_increasing_id())
    counts = rows.groupBy(F.col("device_id").alias("_device")).agg(F.count(F.lit(1)).alias("_n"))
    salted = rows.join(counts, rows["device_id"].eqNullSafe(counts["_device"])).drop("_device")
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_file)))
    parts = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (salted.withColumn("_salt", F.pmod(F.col("_row"), buckets))
                  .repartition(parts, "device_id", "_salt")
                  .drop("_row", "_n", "_salt"))


# A lake has a folder and a file for every truck, and on a local or mounted disk each new one costs a process that sets its
# permissions. Whole folders are therefore moved into place, not made a second time (version 1), and no checksum file is
# written beside each data file: Parquet pages hold checksums of their own. Other stores ignore the settings for disks.
MANY_FOLDERS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "1",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _first_attempt(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Note in the lake that a batch is being written; false if it may have been before."""
    note = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_begun/batch_id={batch_id}")
    store = note.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    known = store.exists(note.getParent()) or not store.exists(note.getParent().getParent())  # else written without notes
    first = known and not store.exists(note)
    if known:
        store.mkdirs(note)
    return first


def append_lake(batch: DataFrame, path: str, batch_id: int, rows_per_file: int = LAKE_ROWS_PER_FILE) -> None:
    """Append the ten staging columns to the lake, under ``device_id=<id>/batch_id=<n>`` (see ``lake_layout``).

    Only the folders of this batch are replaced, and only a batch that is written again has any.
    """
    rows = lake_layout(batch, rows_per_file).withColumn("batch_id", F.lit(batch_id).cast("long"))
    if _first_attempt(batch.sparkSession, path, batch_id):
        writer = rows.write.mode("append")
    else:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**MANY_FOLDERS).partitionBy("device_id", "batch_id").parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a stored table whole and return it as read back from storage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_tables_csv(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Overwrite one CSV folder with a header row per table; nulls become empty fields."""
    paths = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("header", True).option("nullValue", "").csv(path)
        paths[name] = path
    return paths
