"""Text formatting helpers for the dashboard and device topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MQTT topic prefix under which every truck publishes its readings.
TELEMETRY_TOPIC_PREFIX = "fleet/telemetry/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_decimals(c: Column | str, digits: int) -> Column:
    """Plain fixed-point text with ``digits`` decimals and no grouping commas.

    ``format_number`` rounds the exact binary value half-to-even, the same as C's
    ``printf``; the grouping commas it adds are removed.
    """
    return F.regexp_replace(F.format_number(_col(c), digits), ",", "")


def format_gps(lat: Column | str, lon: Column | str) -> Column:
    """'GPS: <lat> | <lon>' with four decimals each; null when either is null."""
    lat_c, lon_c = _col(lat), _col(lon)
    return F.when(lat_c.isNotNull() & lon_c.isNotNull(),
                  F.concat(F.lit("GPS: "), fixed_decimals(lat_c, 4), F.lit(" | "),
                           fixed_decimals(lon_c, 4)))


def format_usd(amount: Column | str) -> Column:
    """Whole dollars with comma thousands separators, e.g. 400,000."""
    return F.format_number(_col(amount), 0)


def device_topic(device_id: Column | str, prefix: str = TELEMETRY_TOPIC_PREFIX) -> Column:
    """The topic a device publishes on: prefix followed by the device id."""
    return F.concat(F.lit(prefix), _col(device_id))


def device_name(number: Column | str) -> Column:
    """Device id for a firmware unit number: 'truck_0' followed by the number, unpadded."""
    return F.concat(F.lit("truck_0"), _col(number).cast("string"))
