"""The two cleaning passes over telemetry, and measured sync lag.

The per-truck tables and the dashboard read the same fact table but clean it
differently (see ``coldtrace.functions.flags``); both turn NaN temperatures
into nulls so aggregates skip a failed sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coldtrace.functions import epoch_to_time, exact_flag, lenient_flag, nan_to_null, seconds_between, utc_text_time


def clean_for_marts(t: DataFrame) -> DataFrame:
    """Numeric temperature (NaN -> null) and lenient substring flags is_shock, is_spoil."""
    return (t.withColumn("temp_c", nan_to_null("temp_c"))
             .withColumn("is_shock", lenient_flag("ml_shock_prediction"))
             .withColumn("is_spoil", lenient_flag("ml_spoilage_risk")))


def clean_for_dashboard(t: DataFrame) -> DataFrame:
    """Exact-match flags, NaN -> null temperature and device time as event_time."""
    return (t.withColumn("temp_c", nan_to_null("temp_c"))
             .withColumn("is_shock", exact_flag("ml_shock_prediction"))
             .withColumn("is_spoil", exact_flag("ml_spoilage_risk"))
             .withColumn("event_time", epoch_to_time("timestamp")))


def sync_delay(t: DataFrame) -> DataFrame:
    """Adds sync_delay: processed_at - ingested_at in seconds (null if either is unreadable)."""
    return t.withColumn("sync_delay", seconds_between(utc_text_time("processed_at"), utc_text_time("ingested_at")))
