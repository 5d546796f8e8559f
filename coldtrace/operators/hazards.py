"""Where on the map trucks meet shocks and bad roads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.functions import lenient_flag

CELLS_PER_DEGREE = 128
SEVERE_SURFACES = ("Severe", "pothole")  # the worst label of either road model


def road_hazards(t: DataFrame) -> DataFrame:
    """Readings, trucks, shocks and severe surfaces per map cell; rows without a position are left out."""
    lat, lon = F.col("latitude"), F.col("longitude")
    known = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    placed = t.where(known(lat) & known(lon) & ~((lat == 0) & (lon == 0)))
    shock, severe = lenient_flag("ml_shock_prediction"), F.coalesce(F.col("ml_road_surface").isin(*SEVERE_SURFACES), F.lit(False))
    cell = lambda c: F.floor(c * CELLS_PER_DEGREE).cast("long")
    return placed.groupBy(cell(lat).alias("cell_lat"), cell(lon).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("device_id").alias("trucks"),
        F.count_if(shock).alias("shocks"), F.count_if(severe).alias("severe"),
        (F.count_if(shock | severe) / F.count(F.lit(1))).alias("hazard_share"))
