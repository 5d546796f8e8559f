"""Sources and sinks: round trips through files and malformed inputs."""

from __future__ import annotations

import os
import string

from pyspark.sql import functions as F

from coldtrace.operators.dashboard import truck_detail
from coldtrace.plans.bridge import bridge_rows
from coldtrace.plans.edge import edge_publish_readings
from coldtrace.plans.worker import read_staging_with_quarantine
from coldtrace.schemas import MESSAGES, STAGING_COLUMNS, TELEMETRY
from coldtrace.sinks import files
from coldtrace.sinks.lake import compact_lake
from coldtrace.sources.staging import parse_staging_lines, read_staging_csv, read_staging_text
from coldtrace.sources.tables import read_lake, read_table
from coldtrace.sources.training import read_training_set
from coldtrace.streaming import ingest
from coldtrace.streaming.common import read_batches, run_to_end
from tests.compare import assert_same_rows


def _bridge_batch(spark, data_root):
    return bridge_rows(read_table(spark, os.path.join(data_root, "odd"), "messages"))


def test_staging_log_round_trip(spark, data_root, scratch_dir):
    rows = _bridge_batch(spark, data_root)
    path = os.path.join(scratch_dir, "staging")
    files.write_staging(rows, path, 0)
    for _ in range(2):  # a batch that is written again repeats nothing
        files.write_staging(rows.limit(3), path, 1)
    text = read_staging_text(spark, path)
    parsed = parse_staging_lines(text)
    assert parsed.count() == rows.count() + 3
    expected = rows.select(
        "device_id", "temp_c", "humidity", F.col("is_shock").cast("string").alias("ml_shock_prediction"),
        F.col("road_surface").alias("ml_road_surface"), F.col("is_spoil").cast("string").alias("ml_spoilage_risk"),
        "latitude", "longitude", "timestamp",
        F.date_format("ingested_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("ingested_at"))
    csv_read = read_staging_csv(spark, path)
    plain = expected.where(~F.col("device_id").contains(",") & ~F.col("device_id").contains('"'))
    assert_same_rows(csv_read.join(plain.select("device_id").distinct(), "device_id", "left_semi").toPandas(),
                     expected.unionByName(expected.limit(3)).join(plain.select("device_id").distinct(), "device_id",
                                                                 "left_semi").toPandas())


def test_fact_table_archives_and_lake(spark, data_root, scratch_dir):
    t = read_table(spark, os.path.join(data_root, "odd"), "telemetry")
    fact, log, docs, lake = (os.path.join(scratch_dir, name) for name in ("telemetry", "master_log", "documents", "lake"))
    files.export_documents(t.where(F.lit(False)), docs, 0)
    assert not os.path.exists(docs)
    for batch_id in (0, 1, 1):  # the second batch is retried
        files.append_telemetry(t, fact, batch_id)
        files.append_master_log(t, log, batch_id)
        files.export_documents(t, docs, batch_id)
        files.append_lake(t, lake, batch_id, rows_per_file=50)
    rows = 2 * t.count()
    assert [spark.read.parquet(fact).count(), spark.read.option("header", True).schema(TELEMETRY).csv(log).count(),
            spark.read.json(docs).count(), read_lake(spark, lake).count()] == [rows] * 4
    first = spark.read.text(docs).first()[0]
    assert '"device_id":' in first and '"processed_at":' in first
    assert read_lake(spark, lake).columns == STAGING_COLUMNS
    hot = os.listdir(os.path.join(lake, "device_id=truck_01", "batch_id=1"))
    assert len([f for f in hot if f.endswith(".parquet")]) > 1
    detail = truck_detail(read_lake(spark, lake), "truck_01")
    assert "PartitionFilters: [isnotnull(device_id" in detail._jdf.queryExecution().executedPlan().toString()
    assert detail.count() == 2 * t.where(F.col("device_id") == "truck_01").count()


def test_compaction_keeps_every_row(spark, data_root, scratch_dir):
    t = read_table(spark, os.path.join(data_root, "odd"), "telemetry").withColumn("device_id", F.regexp_replace("device_id", "truck_01", "007"))
    lake, target, again = (os.path.join(scratch_dir, name) for name in ("lake", "merged", "again"))
    for batch_id in range(3):
        files.append_lake(t, lake, batch_id, rows_per_file=100)
    counts = compact_lake(spark, lake, target).collect()
    assert sum(r["row_count"] for r in counts) == 3 * t.count() and {r["files_after"] for r in counts} == {1}
    assert any(r["device_id"] == "007" and r["files_before"] > 3 for r in counts)
    assert_same_rows(read_lake(spark, target).toPandas(), read_lake(spark, lake).toPandas())
    assert all(r["files_after"] <= r["files_before"] for r in compact_lake(spark, target, again, file_bytes=1).collect())
    assert read_lake(spark, again).count() == 3 * t.count()


def test_replace_and_export(spark, data_root, scratch_dir):
    t = read_table(spark, os.path.join(data_root, "odd"), "telemetry")
    path = os.path.join(scratch_dir, "table.parquet")
    files.replace_table(t, path)
    assert files.replace_table(t.limit(5), path).count() == 5
    paths = files.export_tables_csv({"telemetry": t}, os.path.join(scratch_dir, "export"))
    back = spark.read.option("header", True).option("multiLine", True).csv(paths["telemetry"])
    assert back.count() == t.count() and back.columns == t.columns
    missing = read_table(spark, scratch_dir, "messages", missing_ok=True)
    assert missing.count() == 0 and missing.schema == MESSAGES


def test_published_messages_and_quarantined_lines_are_stored(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    readings = edge_publish_readings(spark, tables, scratch_dir)
    messages = spark.read.schema("topic string, payload string").json(os.path.join(scratch_dir, "messages"))
    sent = messages.select(F.get_json_object("payload", "$.device_id").alias("d"), F.get_json_object("payload", "$.timestamp").cast("long").alias("t"))
    assert_same_rows(sent.toPandas(), readings.select(F.col("device_id").alias("d"), F.col("timestamp").alias("t")).toPandas())
    parsed = read_staging_with_quarantine(spark, tables, scratch_dir)
    aside = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert 0 < aside.count() == parsed.where("corrupt_record IS NOT NULL").count()


def test_training_set_reader(spark, data_root, scratch_dir):
    rows = read_table(spark, os.path.join(data_root, "odd"), "spoilage_training")
    path = os.path.join(scratch_dir, "training")
    rows.withColumn("note", F.lit("x")).write.option("header", True).csv(path)
    back = read_training_set(spark, path, ("temp_c", "humidity"), "target_spoilage")
    assert back.columns == ["temp_c", "humidity", "target_spoilage"]
    assert_same_rows(back.toPandas(), rows.toPandas())


def test_staged_csv_files_stream_one_batch_per_file(spark, data_root, scratch_dir):
    lines = read_table(spark, os.path.join(data_root, "odd"), "staging_lines")
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").limit(6).collect()]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for name in names:
        text = [r[0] for r in lines.where(F.col("file_name") == name).orderBy("line_no").select("line").collect()]
        with open(os.path.join(landing, name), "w") as f:
            f.write("\n".join(text) + "\n")
    out = os.path.join(scratch_dir, "out")
    run_to_end(ingest.start_ingest(ingest.staged_text_stream(spark, landing, max_files_per_trigger=1), out,
                                   trigger=None))
    fact = read_batches(spark, os.path.join(out, "telemetry"), TELEMETRY)
    want = parse_staging_lines(lines.where(F.col("file_name").isin(names)))
    assert_same_rows(fact.drop("processed_at").toPandas(), want.toPandas())
    assert fact.select("processed_at").distinct().count() == len(names)


def test_messages_with_unknown_topics_are_not_staged(spark):
    # Made-up messages on other topics and an exact-prefix topic.
    rows = [("fleet/status/truck_01", '{"device_id":"truck_01"}', None),
            ("FLEET/telemetry/truck_01", '{"device_id":"truck_01"}', None),
            ("fleet/telemetry/", '{"device_id":"truck_02"}', None)]
    staged = bridge_rows(spark.createDataFrame(rows, MESSAGES)).collect()
    assert [r["device_id"] for r in staged] == ["truck_02"]


def test_a_lake_batch_that_was_cut_short_is_replaced(spark, scratch_dir):
    rows = spark.range(60).select((F.col("id") % 7).cast("string").alias("device_id"), *(F.lit(None).cast(TELEMETRY[c].dataType).alias(c) for c in STAGING_COLUMNS[1:]))
    noted, older = os.path.join(scratch_dir, "noted"), os.path.join(scratch_dir, "older")
    files.lake_layout(rows).withColumn("batch_id", F.lit(1)).write.partitionBy("device_id", "batch_id").parquet(older)
    assert [files._first_attempt(spark, noted, 0), files._first_attempt(spark, noted, 0), files._first_attempt(spark, older, 1)] == [True, False, False]
    for lake in (noted, older):
        files.append_lake(rows.limit(20), lake, 1)  # stands for what a failed run has left
        files.append_lake(rows, lake, 1)
        files.append_lake(rows, lake, 2)
        assert read_lake(spark, lake).count() == 120


def test_a_truck_in_the_lake_costs_one_file(spark, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    rows = spark.range(30).select((F.col("id") % 3).cast("string").alias("device_id"), *(F.lit(None).cast(TELEMETRY[c].dataType).alias(c) for c in STAGING_COLUMNS[1:]))
    for batch_id in (0, 1, 1):  # the second batch is retried
        files.append_lake(rows, lake, batch_id)
    for truck in "012":
        for batch_id in (0, 1):
            (name,) = os.listdir(os.path.join(lake, f"device_id={truck}", f"batch_id={batch_id}"))
            assert name.endswith(".parquet")


def test_one_truck_is_read_from_its_own_folder(spark, scratch_dir):
    lake = os.path.join(scratch_dir, "lake")
    # Made-up ids with every character that a folder name may have to spell otherwise.
    ids = ["truck_01", "TRUCK_01", " truck_01", "007", "ü}", string.printable, "%7B", "\x01\x7f", None]
    rows = spark.createDataFrame([(i,) for i in ids for _ in range(2)], "device_id string").select(
        "device_id", *(F.lit(None).cast(TELEMETRY[c].dataType).alias(c) for c in STAGING_COLUMNS[1:]))
    files.append_lake(rows, lake, 0)
    for device_id in ids[:-1]:
        truck = read_lake(spark, lake, device_id)
        assert [r["device_id"] for r in truck.collect()] == [device_id] * 2
        assert len(truck.inputFiles()) == 1
    assert read_lake(spark, lake, "truck_02").count() == read_lake(spark, lake, "").count() == 0
    assert read_lake(spark, lake).count() == 2 * len(ids)
