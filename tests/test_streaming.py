"""Streams equal their batch jobs, across several input files and a restart."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coldtrace.operators import latest, marts, sequences
from coldtrace.operators.dashboard import fleet_overview
from coldtrace.plans import bridge as bridge_jobs
from coldtrace.plans import lake
from coldtrace.schemas import BRIDGE_ROW, LOCATION_LOG, MESSAGES, SAMPLES, STAGING_LINES, TELEMETRY
from coldtrace.sources.staging import parse_staging_lines
from coldtrace.sources.tables import read_table
from coldtrace.streaming import alerts, bridge, dashboard, ingest, ordered
from coldtrace.streaming import latest as latest_stream
from coldtrace.streaming import marts as marts_stream
from coldtrace.streaming.common import file_stream, read_batches, run_to_end
from tests.compare import assert_same_rows


def split_table(src: str, dest: str, parts: int, order: list[str] | None = None) -> list[str]:
    """Write a table as ``parts`` files (in ``order``), returning their paths."""
    table = pq.read_table(src)
    if order:
        table = table.sort_by([(c, "ascending") for c in order])
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged_in_two_steps(spark, tmp, name, schema, starter, parts=4, order=None):
    """Feed half the files, stop, feed the rest with the same checkpoint (a restart)."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd", f"{name}.parquet")
    landing = os.path.join(tmp, "landing")
    staging = os.path.join(tmp, "all")
    files = split_table(src, staging, parts, order)
    os.makedirs(landing)
    out = os.path.join(tmp, "out")
    for group in (files[: parts // 2], files[parts // 2:]):
        for f in group:
            os.link(f, os.path.join(landing, os.path.basename(f)))
        stream = file_stream(spark, landing, schema, max_files_per_trigger=1)
        run_to_end(starter(stream, out))
    return out


@pytest.fixture()
def tmp(scratch_dir):
    return scratch_dir


def test_stream_device_tables_equal_batch(spark, data_root, tmp):
    out = staged_in_two_steps(spark, tmp, "telemetry", TELEMETRY,
                              lambda s, o: marts_stream.start_device_tables(s, o))
    t = read_table(spark, os.path.join(data_root, "odd"), "telemetry")
    assert_same_rows(spark.read.parquet(f"{out}/device_statistics").toPandas(), marts.device_statistics(t).toPandas())
    assert_same_rows(spark.read.parquet(f"{out}/spoilage_results").toPandas(), marts.spoilage_results(t).toPandas())


def test_stream_fleet_overview_equals_batch(spark, data_root, tmp):
    out = staged_in_two_steps(spark, tmp, "telemetry", TELEMETRY,
                              lambda s, o: marts_stream.start_fleet_overview(s, o))
    t = read_table(spark, os.path.join(data_root, "odd"), "telemetry")
    assert_same_rows(spark.read.parquet(f"{out}/fleet_overview").toPandas(), fleet_overview(t).toPandas())


def test_stream_latest_positions_equal_batch(spark, data_root, tmp):
    out = staged_in_two_steps(spark, tmp, "location_log", LOCATION_LOG,
                              lambda s, o: latest_stream.start_latest_positions(s, o))
    locs = read_table(spark, os.path.join(data_root, "odd"), "location_log")
    got = latest_stream.expand_snapshot(latest_stream.current_snapshot(spark, out))
    assert_same_rows(got.toPandas(), latest.latest_positions(locs).toPandas())


def test_stream_bridge_equals_batch(spark, data_root, tmp):
    out = staged_in_two_steps(spark, tmp, "messages", MESSAGES, lambda s, o: bridge.start_bridge(s, o))
    msgs = read_table(spark, os.path.join(data_root, "odd"), "messages")
    got = read_batches(spark, f"{out}/staged_rows", BRIDGE_ROW)
    assert_same_rows(got.toPandas(), bridge_jobs.bridge_rows(msgs).toPandas())
    staged = spark.read.csv(f"{out}/staging")
    assert staged.count() == got.count()
    assert spark.read.csv(f"{out}/location_log").count() == got.count()


def test_stream_ingest_equals_batch(spark, data_root, tmp):
    out = staged_in_two_steps(spark, tmp, "staging_lines", STAGING_LINES,
                              lambda s, o: ingest.start_ingest(s, o, trigger=None))
    lines = read_table(spark, os.path.join(data_root, "odd"), "staging_lines")
    got = read_batches(spark, f"{out}/telemetry", TELEMETRY)
    assert_same_rows(got.drop("processed_at").toPandas(), parse_staging_lines(lines).toPandas())
    per_batch = got.groupBy("processed_at").count().count()
    assert per_batch >= 2
    assert spark.read.option("header", True).csv(f"{out}/master_log").count() == got.count()
    assert spark.read.json(f"{out}/documents").count() == got.count()
    assert spark.read.parquet(f"{out}/lake").count() == got.count()


def test_stream_shock_latch_equals_batch(spark, data_root, tmp):
    out = staged_in_two_steps(spark, tmp, "samples", SAMPLES, lambda s, o: ordered.start_shock_latch(s, o),
                              order=["boot_no", "uptime_ms"])
    samples = read_table(spark, os.path.join(data_root, "odd"), "samples")
    want = sequences.shock_latch(samples).select("device_id", "boot_no", "uptime_ms", "is_shock", "latched")
    assert_same_rows(read_batches(spark, f"{out}/latched", ordered.LATCHED).toPandas(), want.toPandas())


def test_stream_throttle_equals_batch(spark, data_root, tmp):
    out = staged_in_two_steps(spark, tmp, "samples", SAMPLES, lambda s, o: ordered.start_throttle(s, o),
                              order=["boot_no", "uptime_ms"])
    samples = read_table(spark, os.path.join(data_root, "odd"), "samples")
    want = sequences.throttle(samples).select("device_id", "boot_no", "uptime_ms", "temp_c", "humidity",
                                              "latitude", "longitude")
    assert_same_rows(read_batches(spark, f"{out}/published", ordered.PUBLISHED).toPandas(), want.toPandas())


def test_stream_dashboard_views_equal_batch_views(spark, data_root, tmp):
    from coldtrace.operators.views import dashboard_views

    tables = os.path.join(data_root, "odd")
    out = staged_in_two_steps(spark, tmp, "telemetry", TELEMETRY,
                              lambda s, o: dashboard.start_dashboard(s, tables, o))
    t = read_table(spark, tables, "telemetry")
    batch_views = dashboard_views(t, read_table(spark, tables, "location_log"))
    for name, want in batch_views.items():
        got = spark.read.parquet(os.path.join(out, "views", name))
        if name == "temperature_timeline":
            got = got.drop("batch_id")
        assert_same_rows(got.toPandas(), want.toPandas(), rel=1e-6, ordered=name == "alert_log")


def test_failed_sink_fails_the_batch_after_trying_the_others(spark, data_root, tmp):
    lines = read_table(spark, os.path.join(data_root, "odd"), "staging_lines").limit(50)
    out = os.path.join(tmp, "out")
    os.makedirs(out)
    # Occupy the documents folder with a plain file so that sink cannot write.
    with open(os.path.join(out, "documents"), "w") as f:
        f.write("not a folder")
    with pytest.raises(Exception, match="documents"):
        ingest.fan_out_batch(out)(lines, 0)
    os.rename(os.path.join(out, "documents"), os.path.join(out, "in-the-way"))
    for _ in range(2):  # the retry fills the gap, and another one changes nothing
        ingest.fan_out_batch(out)(lines, 0)
        rows = parse_staging_lines(lines).count()
        assert [spark.read.parquet(f"{out}/telemetry").count(), spark.read.option("header", True).csv(f"{out}/master_log").count(),
                spark.read.json(f"{out}/documents").count(), spark.read.parquet(f"{out}/lake").count()] == [rows] * 4


def test_jobs_run_again_repeat_nothing(spark, data_root, tmp):
    tables = os.path.join(data_root, "odd")
    lines = parse_staging_lines(read_table(spark, tables, "staging_lines")).count()
    messages = bridge_jobs.bridge_rows(read_table(spark, tables, "messages")).count()
    for _ in range(2):
        assert ingest.ingest_staging_files(spark, tables, f"{tmp}/worker").count() == lines
        assert spark.read.json(f"{tmp}/worker/documents").count() == lines
        assert bridge.bridge_ingest_messages(spark, tables, f"{tmp}/bridge").count() == messages
        assert spark.read.text(f"{tmp}/bridge/staging").count() == messages
        assert bridge.bridge_location_feed(spark, tables, f"{tmp}/feed").count() == messages
        assert spark.read.text(f"{tmp}/feed/location_log").count() == messages


def test_runs_over_further_messages_extend_the_position_log(spark, data_root, tmp):
    messages = read_table(spark, os.path.join(data_root, "odd"), "messages")
    for part in (0, 1):
        messages.where(F.crc32("payload") % 2 == part).write.parquet(f"{tmp}/{part}/messages.parquet")
        stored = bridge.bridge_location_feed(spark, f"{tmp}/{part}", f"{tmp}/feed")
    assert stored.count() == bridge_jobs.bridge_rows(messages).count() == spark.read.text(f"{tmp}/feed/location_log").count()


def test_compaction_can_be_run_again(spark, data_root, tmp):
    tables = os.path.join(data_root, "odd")
    first, second = (sorted(map(str, lake.compact_lake(spark, tables, f"{tmp}/lake").collect())) for _ in range(2))
    assert first == second and first


def test_silence_alerts_are_raised_once_and_completed(spark, tmp):
    # Made-up arrivals in minutes: truck a falls silent twice, b once for good, and a late row ends one of b's gaps.
    at = lambda minutes: f"2026-11-01T{minutes // 60:02d}:{minutes % 60:02d}:00.000000Z"
    batches = [[("a", 0), ("a", 10), ("b", 0), ("b", 5)], [("a", 12), ("b", 20), ("b", 20), (None, 40), ("c", None)], [("a", 40), ("b", 13), ("b", 12)], [("a", 51)]]
    seen = []
    for number, rows in enumerate(batches):
        frame = spark.createDataFrame([(d, m if m is None else at(m)) for d, m in rows], "device_id string, ingested_at string")
        frame.coalesce(1).write.mode("append").parquet(f"{tmp}/telemetry")
        run_to_end(alerts.start_silence_alerts(file_stream(spark, f"{tmp}/telemetry", frame.schema), f"{tmp}/out"))
        changed = spark.read.schema(alerts.SILENCE_SCHEMA).parquet(f"{tmp}/out/alerts/batch_id={number}").collect()
        minutes = lambda t: t and t.hour * 60 + t.minute
        seen.append(sorted((r.device_id, minutes(r.silent_since), minutes(r.alert_at), minutes(r.resumed_at)) for r in changed))
    assert seen == [[], [("b", 5, 15, 20)], [("a", 12, 22, 40), ("b", 20, 30, None)], [("a", 40, 50, 51)]]
    assert len(alerts.current_silences(spark, f"{tmp}/out").collect()) == 3


def test_messages_pass_once_in_ten_minutes_whatever_the_batches(spark, tmp):
    draw = random.Random(6)
    start = datetime(2026, 11, 1)
    times = sorted(draw.choice((draw.uniform(0, 90), float(draw.randrange(90)))) for _ in range(400))
    rows = [(f"fleet/telemetry/{draw.choice('ab')}", draw.choice(("nope", "{}", "x")), start + timedelta(minutes=m)) for m in times]
    rows += [("fleet/status/a", "{}", start)]
    expected, passed = [], {}
    for topic, payload, moment in rows[:-1]:
        if (topic, payload) not in passed or moment - passed[topic, payload] > timedelta(minutes=10):
            passed[topic, payload] = moment
            expected.append((topic, payload, moment))
    for name, cuts in (("one", [0, 401]), ("many", [0, 3, 90, 91, 250, 401])):
        for a, b in zip(cuts, cuts[1:]):
            spark.createDataFrame(rows[a:b], MESSAGES).coalesce(1).write.mode("append").parquet(f"{tmp}/{name}/in")
            run_to_end(alerts.start_messages_once(file_stream(spark, f"{tmp}/{name}/in", MESSAGES), f"{tmp}/{name}/out"))
        found = read_batches(spark, f"{tmp}/{name}/out/messages", MESSAGES).collect()
        assert sorted(map(tuple, found)) == sorted(expected)
