"""Column helpers shared by the operators. All are built-in Spark expressions."""

from coldtrace.functions.flags import exact_flag, lenient_flag
from coldtrace.functions.numeric import nan_to_null, round_half_away, selected_value
from coldtrace.functions.text import device_topic, format_gps, format_usd
from coldtrace.functions.time import (
    epoch_to_time,
    position_order,
    rfc3339_or_epoch_time,
    seconds_between,
    time_to_epoch,
    uptime_to_epoch,
    utc_text_time,
    utc_micros_text,
)

__all__ = [
    "exact_flag", "lenient_flag", "nan_to_null", "round_half_away", "selected_value",
    "device_topic", "format_gps", "format_usd", "epoch_to_time", "position_order", "rfc3339_or_epoch_time",
    "seconds_between", "time_to_epoch", "uptime_to_epoch", "utc_text_time", "utc_micros_text",
]
