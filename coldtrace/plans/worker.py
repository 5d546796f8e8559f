"""The worker cycle: staged lines -> typed batch -> fact table, master log, documents and lake."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.session import new_run_dir
from coldtrace.sinks.files import append_lake, append_master_log, append_telemetry, export_documents
from coldtrace.sources.staging import parse_staging_lines, rejects_summary
from coldtrace.sources.tables import read_table

# A staged field, by position, in DuckDB: numbers must parse whole, empty is null.
_INT_RE = r"^\s*[+-]?[0-9]+\s*$"


def _field(i: int) -> str:
    return f"nullif(CASE WHEN len(f) >= {i} THEN f[{i}] END, '')"


def _num(i: int, dtype: str) -> str:
    if dtype == "BIGINT":
        return f"CASE WHEN regexp_full_match({_field(i)}, '{_INT_RE}') THEN TRY_CAST({_field(i)} AS BIGINT) END"
    return f"TRY_CAST({_field(i)} AS DOUBLE)"


_TYPES = ["VARCHAR", "DOUBLE", "DOUBLE", "VARCHAR", "VARCHAR", "VARCHAR", "DOUBLE", "DOUBLE", "BIGINT", "VARCHAR"]
_NAMES = ["device_id", "temp_c", "humidity", "ml_shock_prediction", "ml_road_surface", "ml_spoilage_risk",
          "latitude", "longitude", "timestamp", "ingested_at"]
_BOUND = ",\n       ".join(
    (_field(i) if t == "VARCHAR" else _num(i, t)) + f' AS "{n}"'
    for i, (t, n) in enumerate(zip(_TYPES, _NAMES), start=1))
_FAILS = " OR ".join(f"({_field(i)} IS NOT NULL AND {_num(i, t)} IS NULL)"
                     for i, t in enumerate(_TYPES, start=1) if t != "VARCHAR")

READ_STAGING_WITH_QUARANTINE_SQL = f"""
WITH l AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM staging_lines WHERE length(line) > 0)
SELECT file_name, line_no,
       {_BOUND},
       CASE WHEN len(f) <> 10 OR {_FAILS} THEN line END AS corrupt_record
FROM l"""

STAGING_REJECTS_SUMMARY_SQL = f"""
WITH q AS ({READ_STAGING_WITH_QUARANTINE_SQL})
SELECT file_name, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE corrupt_record IS NOT NULL)::BIGINT AS quarantined,
       count(*) FILTER (WHERE corrupt_record IS NOT NULL AND len(string_split(corrupt_record, ',')) <> 10)::BIGINT
           AS wrong_field_count,
       count(*) FILTER (WHERE corrupt_record IS NOT NULL AND len(string_split(corrupt_record, ',')) = 10)::BIGINT
           AS unparsable_fields
FROM q GROUP BY file_name"""

# Everything but the batch time, whose value is chosen at run time.
STAGED_ROWS_SQL = f"""
WITH l AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM staging_lines WHERE length(line) > 0)
SELECT {_BOUND}
FROM l"""


def batch_time_text(now: datetime | None = None) -> str:
    """A batch time as UTC text 'YYYY-MM-DDTHH:MM:SS.ffffff' (no suffix)."""
    moment = (now or datetime.now(timezone.utc)).astimezone(timezone.utc)
    return moment.strftime("%Y-%m-%dT%H:%M:%S.%f")


def stamp_processed_at(batch: DataFrame, processed_at: str) -> DataFrame:
    """One batch time for every row of the batch."""
    return batch.withColumn("processed_at", F.lit(processed_at))


def fan_out(batch: DataFrame, sinks_dir: str, batch_id: int) -> DataFrame:
    """Write one stamped batch to every sink and return it as stored in the fact table.

    The fact table is written first; the master log, the JSON documents and the
    lake are written from the stored rows, so all sinks hold the same batch. A
    failing sink raises after the others have been attempted. Every sink replaces
    what it holds of this ``batch_id``, so the caller can retry the whole batch.
    """
    stored = append_telemetry(batch, f"{sinks_dir}/telemetry", batch_id)
    errors = []
    for name, append in (("master_log", append_master_log), ("documents", export_documents), ("lake", append_lake)):
        try:
            append(stored, f"{sinks_dir}/{name}", batch_id)
        except Exception as exc:
            errors.append(f"{name}: {exc}")
    if errors:
        raise RuntimeError("sink failures: " + "; ".join(errors))
    return stored


def read_staging_with_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Positional read with a corrupt_record column; quarantined lines are also written aside verbatim."""
    lines = read_table(spark, tables_dir, "staging_lines")
    parsed = parse_staging_lines(lines, with_corrupt_record=True, keep=["file_name", "line_no"])
    target = out_dir or new_run_dir(spark, "staging_quarantine")
    path = f"{target}/parsed.parquet"
    parsed.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    (stored.where(F.col("corrupt_record").isNotNull())
           .select("file_name", "line_no", F.col("corrupt_record").alias("line"))
           .write.mode("overwrite").parquet(f"{target}/quarantine"))
    return stored


def staging_rejects_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staging file: lines read, lines quarantined, and how many for each reason."""
    return rejects_summary(read_table(spark, tables_dir, "staging_lines"))
