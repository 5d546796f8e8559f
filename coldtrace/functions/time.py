"""Time conversions.

Three clocks meet in the data: device time (epoch seconds, which for firmware
trucks is uptime plus a fixed base and jumps back on reboot), arrival time of a
message (written as UTC text with microseconds), and the batch time of the
worker. All text is read and written in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Firmware devices report uptime seconds plus this base (2024-04-10T00:00:00Z).
FIRMWARE_EPOCH_BASE = 1712716800

# Largest |epoch seconds| that still fits a microsecond timestamp.
_MAX_EPOCH_SECONDS = 9_223_372_036_854

# 'YYYY-MM-DDTHH:MM:SS', optional fraction, optional 'Z' (arrival and batch times).
_UTC_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"
# RFC 3339 date-time: fraction optional, 'Z' or a numeric offset required.
_RFC3339 = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"
_DIGITS = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_time(c: Column | str) -> Column:
    """Epoch seconds to a timestamp; null for null or out-of-range values."""
    col = _col(c).cast("long")
    return F.when(F.abs(col) <= F.lit(_MAX_EPOCH_SECONDS), F.timestamp_seconds(col))


def time_to_epoch(c: Column | str) -> Column:
    """Timestamp to whole epoch seconds."""
    return F.unix_seconds(_col(c))


def uptime_to_epoch(uptime_ms: Column | str, base: int = FIRMWARE_EPOCH_BASE) -> Column:
    """Device time as the firmware reports it: whole seconds of uptime plus ``base``."""
    return F.floor(_col(uptime_ms) / F.lit(1000)).cast("long") + F.lit(base)


def utc_text_time(c: Column | str) -> Column:
    """Read 'YYYY-MM-DDTHH:MM:SS[.f][Z]' as a UTC instant (whatever the session time zone); null if not of that form."""
    col = _col(c)
    return F.when(col.rlike(_UTC_TEXT), F.concat(F.regexp_replace(col, "Z$", ""), F.lit("Z")).try_cast("timestamp"))


def rfc3339_time(c: Column | str) -> Column:
    """An RFC 3339 date-time with its offset as an instant; null for any other text."""
    col = _col(c)
    return F.when(col.rlike(_RFC3339), F.upper(col).try_cast("timestamp"))


def rfc3339_or_epoch_time(c: Column | str) -> Column:
    """Position-log time: ASCII digits are epoch seconds, else an RFC 3339 instant."""
    col = _col(c)
    return F.when(col.rlike(_DIGITS), epoch_to_time(col.try_cast("long"))).otherwise(rfc3339_time(col))


def position_order(c: Column | str, micros: Column | str) -> Column:
    """A value that sorts position-log times, whatever their size; null if unreadable.

    Epoch seconds can have more digits than any number type or timestamp holds,
    so whole seconds are compared by their count of digits, then by the digits.
    ``micros`` is the column of ``rfc3339_time(c)`` in microseconds; it is used
    several times, so a projection of its own keeps the text from being parsed again.
    """
    col, micros = _col(c), _col(micros)
    second = F.lit(1_000_000)

    def order(digits: Column, rest: Column) -> Column:
        return F.struct(F.length(digits).alias("size"), digits.alias("digits"), rest.alias("micros"))

    return (F.when(col.rlike(_DIGITS), order(F.regexp_replace(col, "^0+(?=.)", ""), F.lit(0).cast("long")))
            .when(micros >= 0, order(F.floor(micros / second).cast("string"), micros % second))
            .when(micros < 0, F.struct(F.lit(0).alias("size"), F.lit("").alias("digits"), micros.alias("micros"))))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def utc_micros_text(ts: Column | str, zulu: bool = True) -> Column:
    """A timestamp as UTC text 'YYYY-MM-DDTHH:MM:SS.ffffff', with a 'Z' suffix unless ``zulu`` is off.

    Built from the instant's epoch microseconds with integer arithmetic, so
    the text is UTC whatever the session time zone (no daylight-saving gaps).
    """
    micros = F.unix_micros(_col(ts))
    day_us, hour_us, minute_us, second_us = 86_400_000_000, 3_600_000_000, 60_000_000, 1_000_000
    day = F.floor(micros / F.lit(day_us))
    rem = micros - day * F.lit(day_us)

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    parts = [F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
             two(F.floor(rem / F.lit(hour_us))), F.lit(":"),
             two(F.floor((rem % F.lit(hour_us)) / F.lit(minute_us))), F.lit(":"),
             two(F.floor((rem % F.lit(minute_us)) / F.lit(second_us))), F.lit("."),
             F.lpad((rem % F.lit(second_us)).cast("string"), 6, "0")]
    if zulu:
        parts.append(F.lit("Z"))
    return F.concat(*parts)
