"""Losses, slow changes and the lake by place, against their SQL or plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from coldtrace.operators.temperatures import daily_summaries, temperature_shifts, weekly_quantiles
from coldtrace.plans import lake
from coldtrace.sinks import places
from coldtrace.sources.tables import read_table
from tests.compare import assert_same_rows, duck_connect, duck_rows


def _readings(spark, tables):
    """(truck, day) -> temperatures, read in plain Python."""
    found = defaultdict(list)
    for r in read_table(spark, tables, "telemetry").select("device_id", "ingested_at", "temp_c").collect():
        if r.device_id is not None and r.temp_c is not None and not math.isnan(r.temp_c) and r.ingested_at:
            try:
                found[r.device_id, dt.datetime.fromisoformat(r.ingested_at.removesuffix("Z")).date()].append(r.temp_c)
            except ValueError:
                continue
    return found


def test_quantiles_of_many_readings_stay_within_their_error(spark):
    # Made-up readings: 140,000 in one week, all different.
    n = 140_000
    t = spark.range(n).select(F.lit("a").alias("device_id"), (F.xxhash64("id") % 1_000_000 / 1000).alias("temp_c"),
                              F.concat(F.lit("2026-11-0"), 2 + F.col("id") % 7, F.lit("T08:00:00")).alias("ingested_at"))
    temps = [r.temp_c for r in t.collect()]
    row, = weekly_quantiles(daily_summaries(t)).collect()
    assert row.readings == n and row.week_start == dt.date(2026, 11, 2)
    for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
        assert abs(sum(x <= v for x in temps) / n - q) <= 0.01


def _shifts(days):
    """The shifts of one truck's days, (day, temperatures), followed one by one."""
    mean_count = sum(len(v) for v in days.values()) / len(days)
    means = [(day, statistics.fmean(v)) for day, v in sorted(days.items()) if len(v) >= mean_count / 2]
    if len(means) < 2 or (s := statistics.stdev(m for _, m in means)) < 0.001:
        return
    usual = statistics.fmean(m for _, m in means)
    for direction, sign in (("warmer", 1), ("colder", -1)):
        total, run = 0.0, []
        for day, mean in means:
            run = run + [(day, mean)] if total > 0 else [(day, mean)]
            total = max(0.0, total + sign * (mean - usual) / s - 0.5)
            if total > 4:
                yield direction, run[0][0], day, usual, statistics.fmean(m for _, m in run) - usual
                total = 0.0


def _compare_shifts(found, readings):
    trucks = defaultdict(dict)
    for (device, day), temps in readings.items():
        finite = [t for t in temps if math.isfinite(t)]
        if finite:
            trucks[device][day] = finite
    expected = sorted((device, *shift) for device, days in trucks.items() for shift in _shifts(days))
    rows = sorted(tuple(r) for r in found.collect())
    assert [r[:4] for r in rows] == [e[:4] for e in expected]
    for r, e in zip(rows, expected):
        assert r[4:] == pytest.approx(e[4:]) and (r[5] > 0) == (r[1] == "warmer")
    return len(rows)


def test_shifts_both_ways_and_repeated_shifts_are_found(spark):
    # Made-up trucks: one warms up for good, one cools down for a while, one has a single day, one never changes.
    first = dt.date(2026, 9, 1)
    temps = {"warming": [2 + (i > 30) * 3 + i % 3 / 10 for i in range(60)], "cooled": [-1 - (20 < i < 28) * 4 + i % 2 / 10 for i in range(50)],
             "new": [5.0], "steady": [4.0] * 20}
    readings = {(truck, first + dt.timedelta(days=i)): [v - 0.5, v + 0.5] for truck, values in temps.items() for i, v in enumerate(values)}
    readings["warming", first + dt.timedelta(days=70)] = [90.0] * 0 + [float("inf"), 3.0]
    rows = [(truck, f"{day}T10:00:00Z", v) for (truck, day), values in readings.items() for v in values]
    t = spark.createDataFrame(rows, "device_id string, ingested_at string, temp_c double")
    assert _compare_shifts(temperature_shifts(t), readings) >= 3


def test_a_window_reads_few_of_the_files(spark, scratch_dir):
    # Made-up places: a grid over eight by eight degrees, one crowded spot, and rows without or off the map.
    nan, inf = float("nan"), float("inf")
    rows = [(f"{i}-{j}", i / 10, j / 10) for i in range(-40, 40) for j in range(-40, 40)] + [("spot", 1.5, 1.5)] * 500
    rows += [("none", None, 1.0), ("nan", nan, 1.0), ("both", nan, nan), ("far", 1e300, -inf), ("pole", 90.0, 180.0)]
    path = f"{scratch_dir}/lake"
    places.write_by_place(spark.createDataFrame(rows, "device_id string, latitude double, longitude double"), path)
    assert spark.read.parquet(path).count() == len(rows)
    for lat, lon in (((1.0, 1.9), (1.2, 1.7)), ((-1.0, 1.0), (-0.5, 0.0)), ((80.0, inf), (-inf, inf))):
        window = places.read_window(spark, path, lat, lon)
        assert sorted(tuple(r) for r in window.collect()) == sorted(
            r for r in rows if r[1] is not None and lat[0] <= r[1] <= lat[1] and lon[0] <= r[2] <= lon[1])
    window = places.read_window(spark, path, (1.0, 1.9), (1.2, 1.7))
    files = spark.read.parquet(path).select("_metadata.file_path").distinct().count()
    plan = window._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [isnotnull(lat_cell" in plan.toString()
    folder = spark.read.parquet(path).where("lat_cell = 1 AND lon_cell = 1").select("_metadata.file_path").distinct().count()
    assert folder * 8 < files
