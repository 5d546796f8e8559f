"""Column helpers: time parsing, formatting, rounding, device naming."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from coldtrace import functions as cf
from coldtrace.functions.text import device_name
from coldtrace.plans import edge
from coldtrace.sources.tables import read_table


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_epoch_and_uptime(spark):
    assert one(spark, cf.epoch_to_time, 0, "bigint") == dt.datetime(1970, 1, 1)
    assert one(spark, cf.epoch_to_time, None, "bigint") is None
    assert one(spark, cf.epoch_to_time, 10 ** 15, "bigint") is None
    assert one(spark, cf.uptime_to_epoch, 141_999, "bigint") == 141 + 1712716800


@pytest.mark.parametrize("text,ok", [
    ("2026-11-01T10:00:00.123456Z", True), ("2026-11-01T10:00:00", True), ("2026-11-01T10:00:00.5", True),
    ("true", False), ("ingested_at", False), ("2026-13-01T10:00:00Z", False), ("2026-11-01 10:00:00", False)])
def test_utc_text(spark, text, ok):
    assert (one(spark, cf.utc_text_time, text, "string") is not None) == ok


@pytest.mark.parametrize("text,expected", [
    ("1712716982", dt.datetime(2024, 4, 10, 2, 43, 2)),
    ("2026-11-01T10:00:00.250000Z", dt.datetime(2026, 11, 1, 10, 0, 0, 250000)),
    ("2026-11-01T12:00:00+02:00", dt.datetime(2026, 11, 1, 10, 0, 0)),
    ("2026-11-01t10:00:00z", dt.datetime(2026, 11, 1, 10, 0, 0)),
    ("2026-11-01T10:00:00", None), ("12a", None), (None, None)])
def test_position_log_time(spark, text, expected):
    assert one(spark, cf.rfc3339_or_epoch_time, text, "string") == expected


def test_seconds_between_keeps_microseconds(spark):
    df = spark.createDataFrame([("2026-11-01T10:00:05.500001", "2026-11-01T10:00:00.000000Z")], "p string, i string")
    got = df.select(cf.seconds_between(cf.utc_text_time("p"), cf.utc_text_time("i"))).first()[0]
    assert got == pytest.approx(5.500001, abs=1e-9)


@pytest.mark.parametrize("lat,lon,text", [
    (47.37124, 8.54175, "GPS: 47.3712 | 8.5418"), (-0.00004, 1234.5, "GPS: -0.0000 | 1234.5000"),
    (0.03125, 0.0, "GPS: 0.0312 | 0.0000"), (None, 1.0, None)])
def test_format_gps(spark, lat, lon, text):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert df.select(cf.format_gps("lat", "lon")).first()[0] == text


def test_money_and_names(spark):
    assert one(spark, cf.format_usd, 400000.0, "double") == "400,000"
    assert one(spark, device_name, 7, "int") == "truck_07"
    assert one(spark, cf.device_topic, "truck_07", "string") == "fleet/telemetry/truck_07"


@pytest.mark.parametrize("value,expected", [(23.41, 23.41), (1.005, 1.0), (2.675, 2.68), (-0.125, -0.13), (0.125, 0.13)])
def test_round_half_away(spark, value, expected):
    assert one(spark, lambda c: cf.round_half_away(c, 2), value, "double") == expected


def test_selected_value(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "x"), ("b", "y")], "g string, v string")
    got = {r["g"]: r["s"] for r in df.groupBy("g").agg(cf.selected_value("v").alias("s")).collect()}
    assert got == {"a": "x", "b": None}


def test_encoded_messages_carry_the_nine_fields(spark, data_root):
    tables = os.path.join(data_root, "odd")
    readings = {(r["device_id"], r["boot_no"], r["uptime_ms"]): r.asDict()
                for r in edge.published_readings(read_table(spark, tables, "samples")).collect()}
    messages = edge.encode_messages(spark, tables).collect()
    assert len(messages) == len(readings)
    for m in messages:
        payload = json.loads(m["payload"])
        assert set(payload) == set(edge.MESSAGE_FIELDS)
        want = readings[(m["device_id"], m["boot_no"], m["uptime_ms"])]
        assert m["topic"] == "fleet/telemetry/" + m["device_id"]
        for k in edge.MESSAGE_FIELDS:
            assert payload[k] == (None if want[k] != want[k] else want[k])
        assert "NaN" not in m["payload"]
        assert payload["ml_shock_prediction"] in ("true", "false")
