"""Full scans of stored tables.

A table lives at ``<folder>/<name>.parquet`` (a file or a folder of part files).
Reading goes through the Parquet source, so column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coldtrace.schemas import STAGING_COLUMNS, TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read stored files, or an empty frame with ``schema`` where nothing has been stored yet.

    Spark looks the path up in whatever store it names; any error but a missing path is raised.
    """
    try:
        return spark.read.schema(schema).format(fmt).options(**options).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, folder: str, name: str, *, missing_ok: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder``; with ``missing_ok``, an absent table reads as an empty one."""
    path = table_path(folder, name)
    return read_or_empty(spark, path, TABLE_SCHEMAS[name]) if missing_ok else spark.read.parquet(path)


# Characters that Spark writes as %XX in the name of a partition folder.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def read_lake(spark: SparkSession, path: str, device_id: str | None = None) -> DataFrame:
    """The ten staging columns of the lake, whose folders are ``device_id=<id>/batch_id=<n>``.

    Given a ``device_id``, only that truck's folder is looked up, however many
    trucks the lake has. A filter on ``device_id`` over the whole lake also reads
    only that truck's files, but lists all folders first. Ids stay text, also
    where all of them are digits; null and empty ids both read as null.
    """
    schema = StructType([TABLE_SCHEMAS["telemetry"][c] for c in STAGING_COLUMNS])
    root = path.rstrip("/")
    folder = root if device_id is None else f"{root}/device_id={_ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', device_id)}"
    return read_or_empty(spark, folder, schema, basePath=root).select(*STAGING_COLUMNS)
