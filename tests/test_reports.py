"""Reports whose results are worked out again in plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from coldtrace.plans import edge, reports
from coldtrace.schemas import STAGING_LINES
from coldtrace.sources.staging import parse_staging_lines, realigned_lines
from coldtrace.sources.tables import read_table


def test_lines_follow_their_files_header(spark):
    # Made-up files: one with a header in another order, one without.
    rows = [("a", 1, ""), ("a", 2, "timestamp,device_id,extra,temp_c"), ("a", 3, "12,truck_01,x,4.5,9"), ("a", 4, "x,truck_02"),
            ("b", 1, "truck_03,NaN,40,true"), ("b", 2, "timestamp,device_id")]
    found = {(r.file_name, r.line_no): r for r in realigned_lines(spark.createDataFrame(rows, STAGING_LINES)).collect()}
    assert set(found) == {("a", 3), ("a", 4), ("b", 1), ("b", 2)}
    assert found["a", 3][2:5] == ("truck_01", 4.5, None) and found["a", 3].timestamp == 12 and found["a", 3].has_header
    assert found["a", 4][2:4] == ("truck_02", None) and found["a", 4].timestamp is None
    assert found["b", 1].humidity == 40.0 and found["b", 1].temp_c != found["b", 1].temp_c and not found["b", 1].has_header
    assert found["b", 2].device_id == "timestamp"


def test_every_line_but_headers_is_recovered(spark, data_root):
    tables = os.path.join(data_root, "odd")
    lines = read_table(spark, tables, "staging_lines")
    recovered = reports.recover_misordered_staging(spark, tables)
    headers = lines.where(F.array_contains(F.split("line", ","), "device_id")).count()
    assert recovered.count() == parse_staging_lines(lines).count() - headers
    assert recovered.where("has_header AND temp_c IS NOT NULL").count() > 0


def test_messages_delivered_again_change_no_verdict(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    once = {r.device_id: r for r in reports.verdicts_from_messages(spark, tables, f"{scratch_dir}/out").collect()}
    messages = read_table(spark, tables, "messages")
    twice = f"{scratch_dir}/tables"
    messages.union(messages).write.parquet(f"{twice}/messages.parquet")
    again = {r.device_id: r for r in reports.verdicts_from_messages(spark, twice, f"{scratch_dir}/out").collect()}
    assert set(once) == set(again)
    for device, row in once.items():
        changed = again[device].asDict() | {"deliveries": again[device].deliveries // 2}
        assert changed == row.asDict() and row.deliveries >= row.readings > 0
        assert (row.status == "SPOILED") == (row.max_temp > 8 or row.total_shocks > 0)


def test_confusion_counts_equal_a_count_of_scored_rows(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = reports.evaluate_edge_models(spark, tables).collect()
    judged = edge.scoring.score_shock(read_table(spark, tables, "shock_training")).select("target_shock", "is_shock").collect()
    assert {(r.target, r.prediction): r.samples for r in rows if r.model == "shock"} == Counter((t, int(p)) for t, p in judged)
    shares = defaultdict(float)
    for r in rows:
        shares[r.model, r.target] += r.share_of_target
    assert len(shares) == 7 and all(abs(s - 1) < 1e-9 for s in shares.values())
