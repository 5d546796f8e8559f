"""Straight-line temperature trend and the 12-hour forecast with its confidence band.

The fit is ordinary least squares of ``temp_c`` on device time (epoch
seconds), pooled over the whole fleet by default. All sums come from Spark's
centred ``regr_*`` aggregates in one pass (partial per task, merged once), so
raw epoch seconds never get squared. Predictions use ``x - mean(x)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.functions import epoch_to_time, nan_to_null
from coldtrace.functions.stats import t_quantile_expr

HORIZON_HOURS = 12
STEP_SECONDS = 3600
CONFIDENCE = 0.95


def _xy(t: DataFrame) -> tuple[Column, Column]:
    return F.col("timestamp").cast("double"), nan_to_null("temp_c")


def regression_stats(t: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n, means and centred sums of squares of (x = timestamp, y = temp_c), plus the latest timestamp."""
    x, y = _xy(t)
    aggs = [F.regr_count(y, x).alias("n"),
            F.regr_avgx(y, x).alias("mean_x"), F.regr_avgy(y, x).alias("mean_y"),
            F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
            F.max("timestamp").alias("last_timestamp")]
    grouped = t.groupBy(*by) if by else t.groupBy()
    return grouped.agg(*aggs)


def _fit_columns(stats: DataFrame) -> DataFrame:
    slope = F.when((F.col("n") > 0) & (F.col("sxx") != 0), F.col("sxy") / F.col("sxx"))
    s2 = F.greatest(F.lit(0.0), (F.col("syy") - F.col("slope") * F.col("sxy")) / (F.col("n") - 2))
    return (stats.withColumn("slope", slope)
                 .withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))
                 .withColumn("sigma", F.when((F.col("n") >= 3) & F.col("slope").isNotNull(), F.sqrt(s2))))


def temperature_trend(t: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(n, slope, intercept, sigma) pooled, or per group of ``by``."""
    fit = _fit_columns(regression_stats(t, by))
    return fit.select(*(by or []), F.col("n").cast("long").alias("n"), "slope", "intercept", "sigma")


def forecast_grid(t: DataFrame, hours: int = HORIZON_HOURS, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Forecast instants T + step * k for k = 0..hours, T the latest timestamp; none if there is no timestamp."""
    last = t.agg(F.max("timestamp").alias("last_timestamp")).where(F.col("last_timestamp").isNotNull())
    steps = hours * 3600 // step_seconds
    return (last.select(F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("k"), "last_timestamp")
                .select(F.col("k").cast("int").alias("k"),
                        epoch_to_time(F.col("last_timestamp") + F.col("k") * F.lit(step_seconds)).alias("forecast_time")))


def temperature_forecast(t: DataFrame, hours: int = HORIZON_HOURS, step_seconds: int = STEP_SECONDS,
                         level: float = CONFIDENCE) -> DataFrame:
    """Fitted mean at each forecast instant with its confidence interval (not a prediction interval).

    The one-row regression summary is expanded into the grid in place (no
    join); fit is null when Sxx = 0, the bounds are null below 3 observations.
    """
    return forecast_from_stats(regression_stats(t), hours, step_seconds, level)


def forecast_from_stats(stats: DataFrame, hours: int = HORIZON_HOURS, step_seconds: int = STEP_SECONDS,
                        level: float = CONFIDENCE) -> DataFrame:
    """The forecast grid from a one-row regression summary (see ``regression_stats``)."""
    fit = _fit_columns(stats).where(F.col("last_timestamp").isNotNull())
    steps = hours * 3600 // step_seconds
    grid = fit.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(steps))))
    x = (F.col("last_timestamp") + F.col("k") * F.lit(step_seconds)).cast("double")
    dx = x - F.col("mean_x")
    centre = F.col("mean_y") + F.col("slope") * dx
    q = t_quantile_expr(1.0 - (1.0 - level) / 2.0, F.col("n") - 2)
    s2 = F.greatest(F.lit(0.0), (F.col("syy") - F.col("slope") * F.col("sxy")) / (F.col("n") - 2))
    half = q * F.sqrt(s2) * F.sqrt(F.lit(1.0) / F.col("n") + dx * dx / F.col("sxx"))
    band = (F.col("n") >= 3) & F.col("slope").isNotNull()
    return grid.select(
        epoch_to_time(F.col("last_timestamp") + F.col("k") * F.lit(step_seconds)).alias("forecast_time"),
        centre.alias("fit"),
        F.when(band, centre - half).alias("lwr"),
        F.when(band, centre + half).alias("upr"))

BREACH_TEMP = 8.0
# Crossing times beyond this many epoch seconds do not fit a timestamp.
_MAX_EPOCH_SECONDS = 9.2e12
BREACHED, RISING, STABLE, NO_TREND = "BREACHED", "RISING", "STABLE", "NO TREND"


def breach_forecast(t: DataFrame, limit: float = BREACH_TEMP, by: str = "device_id") -> DataFrame:
    """When each truck's fitted temperature line reaches ``limit``.

    Per truck: the fit at its latest device time; BREACHED when that fit is
    above ``limit``; else RISING with the crossing time ``x* = mean_x + (limit -
    mean_y) / slope`` when the slope is positive; else STABLE. NO TREND where
    no line can be fitted, as for a single reading. A crossing too far off for a
    timestamp has hours_to_breach only. One aggregation per truck.
    """
    stats = _fit_columns(regression_stats(t.where(F.col(by).isNotNull()), [by])).where(F.col("n") > 0)
    last_x = F.col("last_timestamp").cast("double")
    fit_last = F.col("mean_y") + F.col("slope") * (last_x - F.col("mean_x"))
    crossing = F.col("mean_x") + (F.lit(limit) - F.col("mean_y")) / F.col("slope")
    rising = (F.col("slope") > 0) & (fit_last <= F.lit(limit))
    return stats.select(
        by,
        F.col("n").cast("long").alias("n"),
        "slope",
        fit_last.alias("fit_at_last"),
        F.when(rising & (crossing < F.lit(_MAX_EPOCH_SECONDS)),
               F.timestamp_micros(F.floor(crossing * F.lit(1e6)))).alias("breach_time"),
        F.when(rising, (crossing - last_x) / F.lit(3600.0)).alias("hours_to_breach"),
        F.when(F.col("slope").isNull(), F.lit(NO_TREND)).when(fit_last > F.lit(limit), F.lit(BREACHED)).when(rising, F.lit(RISING))
         .otherwise(F.lit(STABLE)).alias("status"))
