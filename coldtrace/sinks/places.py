"""A lake laid out by place, for questions about a part of the map.

Rows lie in one folder per degree cell, ``lat_cell=<n>/lon_cell=<n>``. Within a cell they follow a
Z-order curve through finer cells, so each file covers a small area and its column statistics are narrow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each degree cell is halved this many times each way (1/1024 degree is about 100 m).
_HALVINGS = 10


def _cell(c: Column, limit: int) -> Column:
    """Whole degrees, null for no position. What lies off the map counts to the cell at its edge."""
    inside = F.greatest(F.lit(-float(limit)), F.least(F.lit(float(limit)), c))
    return F.when(c.isNotNull() & ~F.isnan(c), F.floor(inside).cast("int"))


def _z_order(lat: Column, lon: Column) -> Column:
    """Position within a degree cell along a Z-order curve: the bits of both fractions in turn."""
    def fraction(c: Column) -> Column:
        part = (c - F.floor(c)) * (1 << _HALVINGS)
        return F.when(F.abs(c) <= 180, F.floor(part).cast("long")).otherwise(0)

    bits = [F.shiftleft(F.shiftright(fraction(c), i).bitwiseAND(F.lit(1).cast("long")), 2 * i + side)
            for i in range(_HALVINGS) for side, c in enumerate((lon, lat))]
    return reduce(Column.bitwiseOR, bits)


def write_by_place(rows: DataFrame, path: str) -> None:
    """Write all rows to the new lake ``path``, neighbours in the same files.

    Rows are dealt by ranges of the curve. A row number behind it splits places where very many rows lie.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    curve = ["lat_cell", "lon_cell", "_z"]
    placed = (rows.withColumn("lat_cell", _cell(lat, 90)).withColumn("lon_cell", _cell(lon, 180))
              .withColumn("_z", _z_order(lat, lon)).withColumn("_row", F.monotonically_increasing_id()))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (placed.repartitionByRange(parts, *curve, "_row").sortWithinPartitions(*curve).drop("_z", "_row")
     .write.partitionBy("lat_cell", "lon_cell").parquet(path))


def read_window(spark: SparkSession, path: str, latitude: tuple[float, float], longitude: tuple[float, float]) -> DataFrame:
    """The rows of a lake by place within both bounds, bounds included; only folders that can hold such rows are read."""
    lake = spark.read.parquet(path)
    for column, cell, limit, (low, high) in (("latitude", "lat_cell", 90, latitude), ("longitude", "lon_cell", 180, longitude)):
        lake = lake.where(F.col(cell).between(_cell(F.lit(float(low)), limit), _cell(F.lit(float(high)), limit))
                          & F.col(column).between(float(low), float(high)))
    return lake.drop("lat_cell", "lon_cell")
