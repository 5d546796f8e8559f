"""Threshold and quirk cases on small hand-built frames."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldtrace.operators import cleaning, dashboard, forecast, kpis, latest, marts, sequences
from coldtrace.operators.copies import repeat_rows
from coldtrace.plans.bridge import bridge_rows
from coldtrace.schemas import LOCATION_LOG, MESSAGES, SAMPLES, TELEMETRY
from coldtrace.sources.messages import parse_messages


def telemetry(spark, rows):
    """Rows of (device_id, temp_c, shock text, spoil text, timestamp); other columns filled plainly."""
    full = [(d, t, 40.0, s, "Smooth", p, 28.6, 77.2, ts, "2026-11-01T00:00:00.000000Z", "2026-11-01T00:00:10.000000")
            for d, t, s, p, ts in rows]
    return spark.createDataFrame(full, TELEMETRY)


def samples(spark, rows):
    """Rows of (device_id, boot_no, uptime_ms, ax, ay, az, temp, humidity)."""
    return spark.createDataFrame([(d, b, u, float(x), float(y), float(z), float(t), float(h), 0.0, 0.0)
                                  for d, b, u, x, y, z, t, h in rows], SAMPLES)


def test_flag_readings_differ_between_marts_and_dashboard(spark):
    texts = ["true", "True", "1", "untrue", None]
    t = telemetry(spark, [("a", 1.0, s, s, 1) for s in texts])
    lenient = [r["is_shock"] for r in cleaning.clean_for_marts(t).collect()]
    exact = [r["is_shock"] for r in cleaning.clean_for_dashboard(t).collect()]
    assert lenient == [True, True, False, True, False]
    assert exact == [True, False, True, False, False]


def test_single_reading_has_zero_variance(spark):
    stats = marts.device_statistics(telemetry(spark, [("a", 5.0, "false", "false", 1)])).first()
    assert stats["temp_variance"] == 0.0 and stats["avg_temp"] == 5.0


def test_spoilage_verdict_thresholds(spark):
    rows = [("m8", 8.0, "false", "false", 1), ("m801", 8.01, "false", "false", 1),
            ("cold", -20.0, "false", "false", 1), ("none", None, "false", "false", 1),
            ("nan", float("nan"), "false", "false", 1)]
    got = {r["device_id"]: r["status"] for r in marts.spoilage_results(telemetry(spark, rows)).collect()}
    assert got == {"m8": "SAFE", "m801": "SPOILED", "cold": "SAFE", "none": "SAFE", "nan": "SAFE"}


def test_kpis_for_three_spoiled_and_two_safe(spark):
    rows = [(f"s{i}", 9.0, "false", "false", 1) for i in range(3)] + [(f"k{i}", 4.0, "false", "false", 1) for i in range(2)]
    spoil = marts.spoilage_results(telemetry(spark, rows))
    assert kpis.total_financial_risk(spoil).first()[0] == 150000.0
    assert kpis.spoiled_count(spoil).first()[0] == 3
    assert kpis.safe_count(spoil).first()[0] == 2
    assert kpis.spoilage_rate(spoil).first()[0] == 60.0
    assert kpis.spoilage_rate_alert(spoil, 60.0).first()["alert"] is False
    assert kpis.fleet_status_color(spoil).first()["color"] == "#95A5A6"
    empty = spoil.where(F.lit(False))
    assert kpis.spoilage_rate(empty).first()[0] == 0.0
    assert kpis.total_financial_risk(empty).first()[0] == 0.0
    assert kpis.fleet_status_color(empty).first()["color"] == "#95A5A6"


def test_routing_advice_needs_more_than_ten_shocks(spark):
    ten = telemetry(spark, [("a", 1.0, "true", "false", i) for i in range(10)])
    eleven = telemetry(spark, [("a", 1.0, "true", "false", i) for i in range(11)])
    assert dashboard.routing_advice(ten).first()["reroute"] is False
    assert dashboard.routing_advice(eleven).first()["message"].startswith("⚠️ ROUTING AI")


def test_shock_latch_example(spark):
    rows = [("a", 0, 1000, 0.0, 0.0, 17.0, 5.0, 40.0)] + \
        [("a", 0, u, 0.0, 0.0, 9.8, 5.0, 40.0) for u in (2000, 5100, 10050)]
    got = sequences.shock_latch(samples(spark, rows)).orderBy("uptime_ms").collect()
    assert [r["latched"] for r in got] == [True, True, True, False]


def test_throttle_example(spark):
    rows = [("a", 0, s * 1000, 0.0, 0.0, 9.8, 5.0, 40.0) for s in (5, 10, 19, 21, 30, 31)]
    rows.append(rows[3])  # a repeated sample is published once
    got = sequences.throttle(samples(spark, rows)).orderBy("uptime_ms").collect()
    assert [r["uptime_ms"] for r in got] == [10000, 21000, 31000]


def _greedy(uptimes, interval):
    out, last = [], 0
    for u in sorted(set(uptimes)):
        if u - last >= interval:
            out.append(u)
            last = u
    return out


def _latch(events):
    value, out = False, []
    for u, shock in sorted(events):
        if shock:
            value = True
        elif u % 5000 < 100:
            value = False
        out.append((u, value))
    return out


@pytest.mark.parametrize("chunk_ms", [10000, 15000, 600000])
def test_chunked_scans_match_a_sequential_walk(spark, chunk_ms):
    rnd = random.Random(7)
    rows = []
    for boot in range(4):
        # the last boot starts before uptime 0; negative uptimes are never published
        u = rnd.randrange(0, 3000) if boot < 3 else -40000
        for _ in range(150):
            u += rnd.choice([1, 50, 400, 999, 1000, 2500, 9999, 10000, 12000, 31000])
            z = 17.0 if rnd.random() < 0.05 else 9.8
            rows.append(("t", boot, u, 0.0, 0.0, z, 5.0, 40.0))
            if rnd.random() < 0.05:
                rows.append(rows[-1])
    df = samples(spark, rows)
    got = sequences.throttle(df, chunk_ms=chunk_ms).select("boot_no", "uptime_ms").collect()
    latched = (sequences.shock_latch(df.where("boot_no < 3"), chunk_ms=chunk_ms)
               .select("boot_no", "uptime_ms", "latched").collect())
    for boot in range(4):
        ups = [r[2] for r in rows if r[1] == boot]
        assert sorted(r["uptime_ms"] for r in got if r["boot_no"] == boot) == _greedy(ups, 10000)
        if boot < 3:
            want = sorted(_latch([(r[2], r[5] > 16.2) for r in rows if r[1] == boot]))
            mine = sorted((r["uptime_ms"], r["latched"]) for r in latched if r["boot_no"] == boot)
            assert mine == want


# Payloads below are made up for the test: valid and broken JSON texts.
PAYLOADS = ['{}}', 'nope', '  {"a":1}  ', '{"a":1,"a":2}', '[1]', '42', 'null', '"str"', 'NaN', '', '{"a":1} x',
            '1]', '{"a":1}]', '[1]]', '{"a":1} {"b":2}', '{"a":', '1,2', 'true', ' ', '01', '1.', '{"a":1}],"k":2',
            '"a"]', '[]]', '{"k":1}}', 'Infinity']


def _strictly_json(text):
    def reject(constant):
        raise ValueError(constant)
    try:
        json.loads(text, parse_constant=reject)
        return True
    except ValueError:
        return False


def test_strict_json_matches_rfc(spark):
    df = spark.createDataFrame([("fleet/telemetry/a", p, None) for p in PAYLOADS], MESSAGES)
    kept = {r["payload"] for r in parse_messages(df).collect()}
    assert kept == {p for p in PAYLOADS if _strictly_json(p)}


def test_bridge_defaults_never_coerce(spark):
    # Made-up device messages covering the bridge's per-field defaults.
    texts = ['{"device_id":"x","temp_c":"24.5","timestamp":1.5,"ml_shock_prediction":true,"latitude":null}',
             '[1]', 'nope', '{"device_id":7,"temp_c":5,"is_shock":true,"road_surface":"Bumpy","timestamp":12}']
    df = spark.createDataFrame([("fleet/telemetry/x", p, None) for p in texts], MESSAGES)
    got = [r.asDict() for r in bridge_rows(df).collect()]
    assert len(got) == 3
    first, array, typed = got
    assert (first["device_id"], first["temp_c"], first["timestamp"], first["is_shock"], first["latitude"]) == \
        ("x", 0.0, 0, False, 0.0)
    assert (array["device_id"], array["road_surface"], array["timestamp"]) == ("unknown", "Smooth", 0)
    assert (typed["device_id"], typed["temp_c"], typed["is_shock"], typed["road_surface"], typed["timestamp"]) == \
        ("unknown", 5.0, True, "Bumpy", 12)
    lenient = bridge_rows(df, dialect="lenient").collect()
    assert lenient[0]["is_shock"] is True


def test_one_truck_against_figures_from_numpy(spark):
    """Made-up readings of one truck, worked out again with numpy."""
    rnd = random.Random(12)
    rows = [(1_800_000_000 + 37 * i, round(rnd.uniform(-4, 11), 1), rnd.random() < 0.4, 47 + rnd.random(), 8 + rnd.random())
            for i in range(20)]
    rows += rows[:4]
    t = spark.createDataFrame([("truck_77", temp, 40.0, "false", "Smooth", str(flag).lower(), lat, lon, ts,
                                "2026-11-01T00:00:00.000000Z", "2026-11-01T00:00:20.000000") for ts, temp, flag, lat, lon in rows], TELEMETRY)
    x, y, flags, lat, lon = (np.array(c, float) for c in zip(*rows))
    s = marts.device_statistics(t).first()
    assert s["reading_count"] == 24
    assert np.allclose([s["avg_temp"], s["temp_variance"], s["avg_latitude"], s["avg_longitude"]], [y.mean(), y.var(ddof=1), lat.mean(), lon.mean()])
    assert math.isclose(marts.temp_std_dev(t).first()[1], y.std(ddof=1))
    v = marts.spoilage_results(t).first()
    assert (v["max_temp"], v["status"], v["financial_loss"]) == (y.max(), "SPOILED", 50000.0)
    o = dashboard.fleet_overview(t).first()
    assert (o["active_trucks"], o["total_shocks"], o["spoilage_alerts"]) == (1, 0, flags.sum())
    assert dashboard.financial_impact(t).first()["financial_loss"] == 50000 * flags.sum()
    slope, centre = np.polyfit(x - x.mean(), y, 1)
    assert math.isclose(forecast.temperature_trend(t).first()["slope"], slope, rel_tol=1e-6)
    error = math.sqrt(((y - centre - slope * (x - x.mean())) ** 2).sum() / 22)
    at = x.max() + 3600 * np.arange(13) - x.mean()
    half = 2.0738730679 * error * np.sqrt(1 / 24 + at ** 2 / ((x - x.mean()) ** 2).sum())  # Student's t, 22 degrees, 97.5 %
    f = forecast.temperature_forecast(t).orderBy("forecast_time").collect()
    assert np.allclose([(r["fit"], r["lwr"], r["upr"]) for r in f], np.stack([centre + slope * at, centre + slope * at - half, centre + slope * at + half], 1), rtol=1e-5)


def test_position_times_of_any_size_are_ranked(spark):
    rows = [("a", 1.0, 1.0, "1712716982"), ("a", 2.0, 2.0, "1712716982000000"), ("b", 1.0, 1.0, "9" * 60), ("b", 2.0, 2.0, "1" + "0" * 60),
            ("c", 1.0, 1.0, "1970-01-01T00:00:09.5Z"), ("c", 2.0, 2.0, "0010"), ("d", 1.0, 1.0, "1960-01-01T00:00:00Z"), ("d", 2.0, 2.0, "x")]
    found = latest.latest_positions(spark.createDataFrame(rows, LOCATION_LOG)).collect()
    assert {r["device_id"]: r["latitude"] for r in found} == {"a": 2.0, "b": 2.0, "c": 2.0, "d": 1.0}


def test_rows_are_repeated_in_blocks(spark):
    df = spark.createDataFrame([("a", 1), ("b", 25), ("c", 0), ("d", None)], "k string, n long")
    assert {r["k"]: r["count"] for r in repeat_rows(df, "n", per_block=10).groupBy("k").count().collect()} == {"a": 1, "b": 25}
    huge = repeat_rows(spark.createDataFrame([("a", 3_000_000_000)], "k string, n long"), "n")
    assert huge.limit(5).count() == 5


def test_joining_stored_tables_equals_the_single_aggregation(spark, data_root):
    import os

    from coldtrace.sources.tables import read_table
    from tests.compare import assert_same_rows

    t = read_table(spark, os.path.join(data_root, "odd"), "telemetry")
    stats, spoil = marts.device_marts(t)
    joined = kpis.related_statistics(spoil, stats)
    direct = marts.device_tables(t)
    assert_same_rows(joined.select(*direct.columns).toPandas(), direct.toPandas())


def test_colours_by_group(spark):
    rows = [("a1", 9.0, "false", "false", 1), ("a2", 9.5, "false", "false", 1),
            ("b1", 7.0, "false", "false", 1), ("b2", 6.5, "false", "false", 1),
            ("c1", 9.0, "false", "false", 1), ("c2", 1.0, "false", "false", 1)]
    trucks = marts.device_tables(telemetry(spark, rows)).withColumn("fleet", F.substring("device_id", 1, 1))
    status = {r["fleet"]: r["color"] for r in kpis.status_color(trucks, ["fleet"]).collect()}
    assert status == {"a": "#E74C3C", "b": "#27AE60", "c": "#95A5A6"}
    mapped = {r["fleet"]: r["color"] for r in kpis.group_map_color(trucks, ["fleet"]).collect()}
    assert mapped == {"a": "#E74C3C", "b": "#F39C12", "c": "#27AE60"}


def test_only_devices_with_long_runs_are_walked_through(spark, monkeypatch):
    # Made-up samples: device d has a run that is longer than the interval, the 300 others have one or two samples.
    rows = [(f"m{i}", 0, 5_000 * i + late) for i in range(1, 301) for late in (0, 900)[:1 + i % 2]] + [("d", 0, t) for t in range(2_000, 9_000, 300)]
    samples = spark.createDataFrame(rows, "device_id string, boot_no int, uptime_ms long")
    walked, follow = [], sequences.throttle
    monkeypatch.setattr(sequences, "throttle", lambda times, *args: walked.append(times) or follow(times, *args))
    found = sequences.throttle_scattered(samples, 1_000, 3_000)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, follow(samples, 1_000, 3_000).collect()))
    assert {r.device_id for r in walked[0].collect()} == {"d"}
