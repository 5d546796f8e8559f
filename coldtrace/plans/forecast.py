"""Temperature trend and forecast jobs over telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldtrace.functions.stats import EXACT_BELOW_DF, exact_table, normal_quantile
from coldtrace.operators import forecast
from coldtrace.sources.tables import read_table

_Y = "CASE WHEN lower(temp_c::VARCHAR) LIKE '%nan' THEN NULL ELSE temp_c END"
_X = '"timestamp"::DOUBLE'
_STATS = f"""regr_count({_Y}, {_X})::BIGINT AS n, regr_avgx({_Y}, {_X}) AS mx, regr_avgy({_Y}, {_X}) AS my,
       regr_sxx({_Y}, {_X}) AS sxx, regr_syy({_Y}, {_X}) AS syy, regr_sxy({_Y}, {_X}) AS sxy"""
_FIT = """CASE WHEN n > 0 AND sxx <> 0 THEN sxy / sxx END"""
_TREND_COLUMNS = f"""n, b AS slope, my - b * mx AS intercept,
       CASE WHEN n >= 3 AND b IS NOT NULL THEN sqrt(greatest(0.0, (syy - b * sxy) / (n - 2))) END AS sigma"""

TEMPERATURE_TREND_SQL = f"""
WITH s AS (SELECT {_STATS} FROM telemetry), f AS (SELECT *, {_FIT} AS b FROM s)
SELECT {_TREND_COLUMNS} FROM f"""

DEVICE_TEMPERATURE_TREND_SQL = f"""
WITH s AS (SELECT device_id, {_STATS} FROM telemetry WHERE device_id IS NOT NULL GROUP BY device_id),
f AS (SELECT *, {_FIT} AS b FROM s)
SELECT device_id, {_TREND_COLUMNS} FROM f WHERE n > 0"""

FORECAST_GRID_SQL = """
SELECT k::INT AS k, to_timestamp(m + 3600 * k) AS forecast_time
FROM (SELECT max("timestamp") AS m FROM telemetry) CROSS JOIN range(13) r(k) WHERE m IS NOT NULL"""

_Z = normal_quantile(0.975)
_TABLE = "[" + ", ".join(repr(q) for q in exact_table(0.975)) + "]"
_CF = (f"({_Z} + ({(_Z**3 + _Z) / 4.0}) / v + ({(5*_Z**5 + 16*_Z**3 + 3*_Z) / 96.0}) / (v*v)"
       f" + ({(3*_Z**7 + 19*_Z**5 + 17*_Z**3 - 15*_Z) / 384.0}) / (v*v*v)"
       f" + ({(79*_Z**9 + 776*_Z**7 + 1482*_Z**5 - 1920*_Z**3 - 945*_Z) / 92160.0}) / (v*v*v*v))")

TEMPERATURE_FORECAST_SQL = f"""
WITH s AS (SELECT {_STATS}, max("timestamp") AS last_ts FROM telemetry),
f AS (SELECT *, {_FIT} AS b, (n - 2)::DOUBLE AS v FROM s WHERE last_ts IS NOT NULL),
q AS (SELECT *, CASE WHEN v < 1 THEN NULL WHEN v < {EXACT_BELOW_DF} THEN {_TABLE}[v::INT] ELSE {_CF} END AS tq,
             sqrt(greatest(0.0, (syy - b * sxy) / (n - 2))) AS s FROM f),
g AS (SELECT *, (last_ts + 3600 * k)::DOUBLE - mx AS dx, last_ts + 3600 * k AS x FROM q CROSS JOIN range(13) r(k))
SELECT to_timestamp(x) AS forecast_time, my + b * dx AS fit,
       CASE WHEN n >= 3 AND b IS NOT NULL THEN my + b * dx - tq * s * sqrt(1.0 / n + dx * dx / sxx) END AS lwr,
       CASE WHEN n >= 3 AND b IS NOT NULL THEN my + b * dx + tq * s * sqrt(1.0 / n + dx * dx / sxx) END AS upr
FROM g"""


def temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled least-squares line of temperature on device time."""
    return forecast.temperature_trend(read_table(spark, tables_dir, "telemetry"))


def device_temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-truck least-squares line, for trucks with at least one observation."""
    t = read_table(spark, tables_dir, "telemetry")
    trend = forecast.temperature_trend(t.where(t.device_id.isNotNull()), by=["device_id"])
    return trend.where(trend.n > 0)


def forecast_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly forecast instants for the next twelve hours."""
    return forecast.forecast_grid(read_table(spark, tables_dir, "telemetry"))


def temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-hour fleet temperature projection with its 95% confidence band."""
    return forecast.temperature_forecast(read_table(spark, tables_dir, "telemetry"))


DEVICE_BREACH_FORECAST_SQL = f"""
WITH s AS (SELECT device_id, {_STATS}, max("timestamp") AS last_ts FROM telemetry WHERE device_id IS NOT NULL
           GROUP BY device_id),
f AS (SELECT *, {_FIT} AS b FROM s WHERE n > 0),
g AS (SELECT *, my + b * (last_ts::DOUBLE - mx) AS fit_last, mx + (8.0 - my) / b AS cross_x FROM f)
SELECT device_id, n, b AS slope, fit_last AS fit_at_last,
       CASE WHEN b > 0 AND fit_last <= 8.0 AND cross_x < 9.2e12 THEN make_timestamp(floor(cross_x * 1e6)::BIGINT) END
           AS breach_time,
       CASE WHEN b > 0 AND fit_last <= 8.0 THEN (cross_x - last_ts::DOUBLE) / 3600.0 END AS hours_to_breach,
       CASE WHEN b IS NULL THEN 'NO TREND' WHEN fit_last > 8.0 THEN 'BREACHED' WHEN b > 0 AND fit_last <= 8.0 THEN 'RISING' ELSE 'STABLE' END AS status
FROM g"""


def device_breach_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per truck: the fitted temperature at its latest device time and when the line reaches 8 C."""
    return forecast.breach_forecast(read_table(spark, tables_dir, "telemetry"))
