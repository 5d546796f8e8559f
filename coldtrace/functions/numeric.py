"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so aggregates skip a failed sensor instead of spreading NaN."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero, as the device firmware does.

    The value is scaled first and rounded as a whole number, the same
    arithmetic as ``round(x * 10^d) / 10^d`` on the device.
    """
    scale = float(10 ** digits)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def selected_value(c: Column | str) -> Column:
    """Aggregate: the single distinct non-null value of a group, else null."""
    col = _col(c)
    return F.when(F.min(col) == F.max(col), F.min(col))
