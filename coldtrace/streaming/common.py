"""Stream sources, triggers and per-batch output folders shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coldtrace.sources.tables import read_or_empty

# Production cadence of the worker and dashboards.
WORKER_TRIGGER = "30 seconds"


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files of ``path``.

    ``path`` may be a folder of files, or a single file, in which case its
    folder is watched for that file name only. ``max_files_per_trigger``
    bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if store.exists(location) and store.getFileStatus(location).isFile():
        return reader.option("pathGlobFilter", location.getName()).load(location.getParent().toString())
    return reader.load(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over stored table ``name`` (``<tables_dir>/<name>.parquet``)."""
    return file_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", schema,
                       max_files_per_trigger=max_files_per_trigger)


def start(writer, trigger: str | None):
    """Start a stream writer: on a processing-time trigger, or draining what is available (None)."""
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a draining stream to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_folder(root: str, batch_id: int) -> str:
    """The output folder of one micro-batch under ``root``."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All committed micro-batch folders under ``root`` as one table (without the batch id); empty before the first."""
    return read_or_empty(spark, root, schema).select(*schema.names)
