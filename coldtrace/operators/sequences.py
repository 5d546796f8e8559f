"""Ordered per-truck operators over raw samples: the display's shock latch and
the publish throttle.

Both follow one truck's samples in ``(boot_no, uptime_ms)`` order and restart
at each boot. A window over ``(device_id, boot_no)`` would send a whole boot of
a busy truck to one task, so both are computed in three steps:

1. Each boot's time line is cut into chunks of ``chunk_ms``, and each chunk is
   summarised by itself (the latch's last event, the throttle's table from the
   first to the last publication). A chunk holds at most ``chunk_ms`` distinct
   samples, since uptime is in whole milliseconds and copies are collapsed first.
2. The summaries of a boot are followed in order. Ten years of uptime are about
   526,000 chunks.
3. The state that enters each chunk is applied inside the chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldtrace.operators.copies import repeat_rows
from coldtrace.operators.scoring import is_shock_expr

# Display latch: a calm sample clears the latch when uptime mod 5000 ms is below 100 ms.
LATCH_PERIOD_MS = 5000
LATCH_RESET_MS = 100
# Devices publish at most once per 10 s, measured from the last published sample.
PUBLISH_INTERVAL_MS = 10000
# Chunk length of the parallel scans (10 minutes of uptime).
CHUNK_MS = 600_000

_KEY = ["device_id", "boot_no", "uptime_ms"]
_BOOT = ["device_id", "boot_no"]


def collapse_copies(samples: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (device_id, boot_no, uptime_ms) with ``_copies`` and the copies' values.

    Rows equal in those three columns are copies, so any copy's values serve.
    """
    aggs = [F.any_value(c).alias(c) for c in columns if c not in _KEY]
    return samples.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("_copies"), *aggs)


def shock_latch(samples: DataFrame, period_ms: int = LATCH_PERIOD_MS, reset_ms: int = LATCH_RESET_MS,
                chunk_ms: int = CHUNK_MS, keep: list[str] | None = None, entering: DataFrame | None = None) -> DataFrame:
    """Adds is_shock and latched: set by a shock, cleared by a calm sample with
    ``uptime_ms % period_ms < reset_ms``, otherwise held; false at each boot.

    ``latched`` is the value after the sample. Extra columns in ``keep`` are
    carried through. One output row per input row, copies included. ``entering``
    (device_id, boot_no, latched) holds the value before these samples, where a boot has one.
    """
    keep = [c for c in (keep or []) if c not in _KEY]
    scored = samples.select(*_KEY, *keep, is_shock_expr().alias("is_shock"))
    events = scored.withColumn(
        "_event", F.when(F.col("is_shock"), F.lit(True))
                   .when(F.col("uptime_ms") % F.lit(period_ms) < F.lit(reset_ms), F.lit(False)))
    distinct = (collapse_copies(events, keep + ["is_shock", "_event"])
                .withColumn("_chunk", F.floor(F.col("uptime_ms") / F.lit(chunk_ms))))
    # Last event of every chunk, then the last event before each chunk.
    last_in_chunk = (distinct.groupBy(*_BOOT, "_chunk")
                     .agg(F.max_by("_event", F.when(F.col("_event").isNotNull(), F.col("uptime_ms")))
                          .alias("_last")))
    before = Window.partitionBy(*_BOOT).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_chunk.select(*_BOOT, "_chunk", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    if entering is not None:
        before_all = entering.select(*_BOOT, F.col("latched").alias("_entering"))
        carry = carry.join(before_all, _BOOT, "left").withColumn("_carry", F.coalesce("_carry", "_entering")).drop("_entering")
    within = (Window.partitionBy(*_BOOT, "_chunk").orderBy("uptime_ms")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latched = (distinct.join(carry, [*_BOOT, "_chunk"], "left")
               .withColumn("latched", F.coalesce(F.last("_event", ignorenulls=True).over(within),
                                                 F.col("_carry"), F.lit(False)))
               .drop("_event", "_carry", "_chunk"))
    return repeat_rows(latched, "_copies")


# --- Throttle ---------------------------------------------------------------

# If a chunk's first publication is _entry, its last one is _exit.
_SUMMARY = T.StructType([T.StructField("device_id", T.StringType()), T.StructField("boot_no", T.IntegerType()),
                         T.StructField("_chunk", T.LongType()), T.StructField("_entry", T.LongType()),
                         T.StructField("_exit", T.LongType())])

# The first sample published in a chunk.
_FIRST = T.StructType(_SUMMARY.fields[:4])


def greedy_run(uptimes: np.ndarray, start_index: int, interval_ms: int) -> list[int]:
    """Indexes emitted by the greedy rule from ``uptimes[start_index]`` (sorted, distinct)."""
    out = [start_index]
    cur = uptimes[start_index]
    n = len(uptimes)
    while True:
        nxt = int(np.searchsorted(uptimes, cur + interval_ms, side="left"))
        if nxt >= n:
            return out
        out.append(nxt)
        cur = uptimes[nxt]


def _summarise(interval_ms: int, chunk_ms: int):
    """A chunk's last publication for each sample that can be its first.

    The publication before the chunk lies before its start, so the first one in it is a
    sample within ``interval_ms`` of the start, or the first sample after that.
    """
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        u = np.sort(pdf["uptime_ms"].to_numpy(dtype=np.int64))
        chunk = int(pdf["_chunk"].iloc[0])
        firsts = u[:int(np.searchsorted(u, chunk * chunk_ms + interval_ms, side="left")) + 1]
        exits = [int(u[greedy_run(u, i, interval_ms)[-1]]) for i in range(len(firsts))]
        return pd.DataFrame({"device_id": pdf["device_id"].iloc[0], "boot_no": pdf["boot_no"].iloc[0],
                             "_chunk": chunk, "_entry": firsts, "_exit": exits})
    return fn


def _follow(interval_ms: int):
    """The first publication in each chunk of a boot, from the summaries in order; the last time sent starts at 0."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_entry")  # entries rise with their chunks
        entries, exits = pdf["_entry"].to_numpy(), pdf["_exit"].to_numpy()
        ends = np.searchsorted(pdf["_chunk"].to_numpy(), pdf["_chunk"].to_numpy(), side="right")
        taken, at, last = [], 0, 0
        while at < len(entries):
            end = int(ends[at])
            first = at + int(np.searchsorted(entries[at:end], last + interval_ms, side="left"))
            if first < end:
                taken.append(first)
                last = int(exits[first])
            at = end
        return pdf.iloc[taken][_FIRST.names]
    return fn


def _publish(interval_ms: int):
    """The samples published in a chunk, from the first one on."""
    def fn(rows: pd.DataFrame, first: pd.DataFrame) -> pd.DataFrame:
        if first.empty:
            return rows.iloc[:0][_KEY]
        rows = rows.sort_values("uptime_ms")
        u = rows["uptime_ms"].to_numpy(dtype=np.int64)
        return rows.iloc[greedy_run(u, int(np.searchsorted(u, int(first["_entry"].iloc[0]))), interval_ms)][_KEY]
    return fn


def throttle(samples: DataFrame, interval_ms: int = PUBLISH_INTERVAL_MS, chunk_ms: int = CHUNK_MS,
             entering: DataFrame | None = None) -> DataFrame:
    """Samples a device publishes: greedy, one per ``interval_ms`` since the last one published.

    Per device and boot the last published uptime starts at 0; a sample is
    published when ``uptime_ms - last >= interval_ms``. Each sample (copies
    collapsed) is published at most once. Returns the published samples with
    all their columns. ``entering`` (device_id, boot_no, uptime_ms) holds the sample
    last published before these, where a boot has one.

    Only keys go through Python; the published ones are then looked up in ``samples``.
    """
    if interval_ms <= 0 or chunk_ms < interval_ms:
        raise ValueError("need 0 < interval_ms <= chunk_ms")
    # A sample below `interval_ms` is never published, so chunks before uptime 0 are left out.
    keys = samples.where(F.col("uptime_ms") >= 0).select(*_KEY).distinct()
    if entering is not None:
        due = entering.select(*_BOOT, (F.col("uptime_ms") + interval_ms).alias("_due"))
        keys = keys.join(due, _BOOT, "left").where(F.col("_due").isNull() | (F.col("uptime_ms") >= F.col("_due"))).drop("_due")
    keys = (keys.withColumn("_chunk", F.floor(F.col("uptime_ms") / F.lit(chunk_ms)).cast("long"))
            .repartition(*_BOOT, "_chunk"))
    by_chunk = keys.groupBy(*_BOOT, "_chunk")
    first = by_chunk.applyInPandas(_summarise(interval_ms, chunk_ms), _SUMMARY).groupBy(*_BOOT).applyInPandas(_follow(interval_ms), _FIRST)
    schema = T.StructType([keys.schema[c] for c in _KEY])
    published = by_chunk.cogroup(first.groupBy(*_BOOT, "_chunk")).applyInPandas(_publish(interval_ms), schema)
    return collapse_copies(samples.join(published, _KEY, "left_semi"), samples.columns).select(*samples.columns)


def throttle_scattered(times: DataFrame, interval_ms: int, chunk_ms: int) -> DataFrame:
    """The device, boot and uptime of what ``throttle`` publishes, for very many devices with few samples each.

    Samples are joined to runs wherever less than ``interval_ms`` lies between neighbours. Of a
    run shorter than that only the first sample is published, which takes no walk through
    the samples; ``throttle`` follows the boots that have longer runs.
    """
    # A sample below `interval_ms` is never published. Samples in one span are less than the interval apart.
    spans = (times.where(F.col("uptime_ms") >= interval_ms).groupBy(*_BOOT, F.floor(F.col("uptime_ms") / interval_ms).alias("_span"))
             .agg(F.min("uptime_ms").alias("_first"), F.max("uptime_ms").alias("_last")))
    in_order = Window.partitionBy(*_BOOT).orderBy("_span")
    apart = F.col("_first") - F.lag("_last").over(in_order) >= interval_ms
    runs = (spans.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_run", F.sum("_apart").over(in_order))
            .groupBy(*_BOOT, "_run").agg(F.min("_first").alias("uptime_ms"), F.max("_last").alias("_last"))
            .withColumn("_walk", F.max(F.col("_last") - F.col("uptime_ms") >= interval_ms).over(Window.partitionBy(*_BOOT))))
    walked = times.join(runs.where("_walk").select(*_BOOT).distinct(), _BOOT, "left_semi").select(*_KEY)
    return runs.where("NOT _walk").select(*_KEY).union(throttle(walked, interval_ms, chunk_ms))
