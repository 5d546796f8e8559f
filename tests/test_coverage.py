"""Coverage jobs against their SQL, and against plain Python where there is none."""

from __future__ import annotations

import json
import os

import pytest

from coldtrace.functions.text import TELEMETRY_TOPIC_PREFIX
from coldtrace.operators.coverage import position_at_reading
from coldtrace.plans import coverage
from coldtrace.sources.tables import read_table
from coldtrace.streaming.alerts import silent_trucks
from tests.compare import assert_same_rows, duck_connect, duck_rows, spark_rows

CASES = {
    "position_at_reading": (coverage.position_at_reading, coverage.POSITION_AT_READING_SQL),
    "truck_availability": (coverage.truck_availability, coverage.TRUCK_AVAILABILITY_SQL),
    "silent_trucks": (silent_trucks, coverage.SILENT_TRUCKS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_coverage_job_matches_its_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(duck_connect(tables), sql))


def test_positions_of_one_instant_and_of_earlier_hours_count(spark):
    # Made-up rows: a tie in one instant, a position hours old, one that is later than the reading, and unusable ones.
    log = [("a", 1.0, 2.0, "2026-11-01T08:00:00Z"), ("a", 1.5, 0.0, "2026-11-01T10:00:00+02:00"), ("a", 9.0, 9.0, "2026-11-01T23:00:00Z"),
           ("a", 0.0, 0.0, "2026-11-01T12:00:00Z"), ("a", float("nan"), 1.0, "2026-11-01T12:00:00Z"), ("a", 5.0, 5.0, "1793534400"), ("b", 3.0, 3.0, "2026-11-01T08:00:00Z")]
    t = [("a", "2026-11-01T22:59:59.5", 1.0)] * 2 + [("a", "2026-11-01T07:00:00", 1.0), ("b", "2026-11-01T08:00:00Z", None), (None, "2026-11-01T09:00:00", 2.0), ("a", "noon", 3.0)]
    found = position_at_reading(spark.createDataFrame(t, "device_id string, ingested_at string, temp_c double"),
                                spark.createDataFrame(log, "device_id string, latitude double, longitude double, timestamp string"))
    rows = sorted(((r.device_id or "", r.ingested_at, r.latitude, r.longitude, r.age_s) for r in found.collect()), key=str)
    assert rows == sorted([("a", t[0][1], 1.5, 0.0, 53999.5)] * 2 + [("a", t[2][1], None, None, None), ("b", t[3][1], 3.0, 3.0, 0.0),
                          ("", t[4][1], None, None, None), ("a", "noon", None, None, None)], key=str)


def test_accelerometer_readings_keep_what_devices_sent(spark, data_root):
    tables = os.path.join(data_root, "odd")
    number = lambda v: v + 0.0 if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    integer = lambda v: v if isinstance(v, int) and not isinstance(v, bool) else None
    text = lambda v: v if isinstance(v, str) else None
    first = {}
    for r in read_table(spark, tables, "messages").collect():
        if r.topic.startswith(TELEMETRY_TOPIC_PREFIX):
            first[r.topic, r.payload] = min(r.arrived_at, first.get((r.topic, r.payload), r.arrived_at))
    expected = []
    for (_, payload), arrived in first.items():
        try:
            p = json.loads(payload)
        except ValueError:
            continue
        if isinstance(p, dict) and any(number(p.get(f"accel_{axis}")) is not None for axis in "xyz"):
            expected.append((text(p.get("device_id")) or "unknown", integer(p.get("timestamp")), *(number(p.get(f"accel_{axis}")) for axis in "xyz"),
                             integer(p.get("ml_state")), text(p.get("ml_label")), text(p.get("ml_reason")), number(p.get("ml_confidence")), arrived))
    assert expected and sorted(map(str, expected)) == sorted(str(tuple(r)) for r in coverage.accelerometer_history(spark, tables).collect())
