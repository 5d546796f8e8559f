"""Jobs on the device-partitioned lake."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.operators import dashboard
from coldtrace.session import new_run_dir
from coldtrace.sinks import lake, places
from coldtrace.sinks.files import append_lake
from coldtrace.sources.staging import parse_staging_lines
from coldtrace.sources.tables import read_lake, read_table

LAKE_BY_PLACE_SQL = """
SELECT device_id, latitude, longitude, temp_c, ml_shock_prediction, ml_road_surface, ml_spoilage_risk, "timestamp", ingested_at
FROM telemetry WHERE latitude BETWEEN 47.0 AND 47.5 AND longitude BETWEEN 8.0 AND 9.0"""


def lake_truck_detail(spark: SparkSession, tables_dir: str, device_id: str = "truck_01", out_dir: str | None = None) -> DataFrame:
    """One truck's history for the drill-through page, read from its own folder of a lake of all telemetry."""
    path = f"{out_dir or new_run_dir(spark, 'lake')}/lake"
    append_lake(read_table(spark, tables_dir, "telemetry"), path, 0)
    return dashboard.truck_detail(read_lake(spark, path, device_id), device_id)


def compact_lake(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Store the staged lines in a lake in several batches, merge each truck's files, and report both file counts.

    Every run merges into a new folder, so one that failed can be run again.
    """
    target = out_dir or new_run_dir(spark, "lake")
    lines = read_table(spark, tables_dir, "staging_lines")
    for batch_id in range(batches):
        own = F.pmod(F.xxhash64("file_name"), F.lit(batches)) == batch_id
        append_lake(parse_staging_lines(lines.where(own)), f"{target}/lake", batch_id)
    return lake.compact_lake(spark, f"{target}/lake", f"{target}/compacted-{uuid.uuid4().hex[:12]}")


def lake_by_place(spark: SparkSession, tables_dir: str, latitude: tuple[float, float] = (47.0, 47.5),
                  longitude: tuple[float, float] = (8.0, 9.0), out_dir: str | None = None) -> DataFrame:
    """Readings within a map window, from a lake of all telemetry laid out by place, so that only files near the window are read."""
    path = f"{out_dir or new_run_dir(spark, 'places')}/lake"
    places.write_by_place(read_table(spark, tables_dir, "telemetry"), path)
    return places.read_window(spark, path, latitude, longitude).select(
        "device_id", "latitude", "longitude", "temp_c", "ml_shock_prediction", "ml_road_surface", "ml_spoilage_risk", "timestamp", "ingested_at")
