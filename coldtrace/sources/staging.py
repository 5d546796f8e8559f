"""Staged CSV lines, bound by position to the ten staging columns.

The staging log has no header and no quoting: each line is split on commas
and field *i* becomes column *i*. Header lines and lines from a producer with
another column order are not recognised, they are bound by position like any
other line. A field that does not parse as its column type is null and the
rest of the line is kept; missing trailing fields are null, extra fields are
ignored, empty lines give no row.

The same parser serves the ``staging_lines`` table (``file_name, line_no,
line``), staged text files read with ``spark.read.text`` and a stream of
staged files; all of it is narrow column arithmetic with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.schemas import STAGING

STAGING_FIELD_COUNT = len(STAGING.fields)


def _typed(raw: Column, dtype: str) -> Column:
    text = F.when(raw != F.lit(""), raw)
    return text if dtype == "string" else text.try_cast(dtype)


def parse_staging_lines(lines: DataFrame, line_col: str = "line", with_corrupt_record: bool = False,
                        keep: list[str] | None = None) -> DataFrame:
    """Bind every non-empty line of ``line_col`` to the staging columns.

    With ``with_corrupt_record`` a ``corrupt_record`` column holds the whole
    line when it has other than ten fields or a non-empty field fails to
    parse, else null. Columns named in ``keep`` are carried through first.
    """
    keep = keep or []
    fields = F.split(F.col(line_col), ",", -1)
    nonempty = lines.where(F.length(F.col(line_col)) > 0).withColumn("_fields", fields)
    cols, failures = [], []
    for i, f in enumerate(STAGING.fields, start=1):
        raw = F.try_element_at(F.col("_fields"), F.lit(i))
        dtype = f.dataType.simpleString()
        value = _typed(raw, dtype)
        cols.append(value.alias(f.name))
        if dtype != "string":
            failures.append((raw != F.lit("")) & value.isNull())
    out = [F.col(c) for c in keep] + cols
    if with_corrupt_record:
        bad = (F.size("_fields") != F.lit(STAGING_FIELD_COUNT)) | reduce(lambda a, b: a | b, failures)
        out.append(F.when(F.coalesce(bad, F.lit(False)), F.col(line_col)).alias("corrupt_record"))
    return nonempty.select(*out)


def read_staging_text(spark: SparkSession, path: str) -> DataFrame:
    """Read staged CSV files as text, keeping the file each line came from."""
    return spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def read_staging_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read staged CSV files with the CSV source (headerless, permissive, positional)."""
    return (spark.read.schema(STAGING).option("header", False).option("mode", "PERMISSIVE")
            .csv(path).select(*STAGING.names))


def rejects_summary(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per staging file: non-empty lines, quarantined lines and why (field count or unparsable field)."""
    parsed = parse_staging_lines(lines, line_col, with_corrupt_record=True, keep=["file_name"])
    bad = F.col("corrupt_record").isNotNull()
    wrong_count = F.size(F.split(F.col("corrupt_record"), ",", -1)) != F.lit(STAGING_FIELD_COUNT)
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad).alias("quarantined"),
        F.count_if(bad & wrong_count).alias("wrong_field_count"),
        F.count_if(bad & ~wrong_count).alias("unparsable_fields"))


def realigned_lines(lines: DataFrame) -> DataFrame:
    """Bind every line by its file's header where the file has one, else by position.

    A file has a header if a field of its first non-empty line is ``device_id``. Unknown
    names and surplus fields are ignored; a column that the header lacks is null. Adds
    ``file_name``, ``line_no`` and ``has_header``.
    """
    filled = lines.where(F.length("line") > 0)
    first = filled.groupBy("file_name").agg(F.min_by(F.struct("line_no", F.split("line", ",", -1).alias("names")), "line_no").alias("_first"))
    headers = first.where(F.array_contains("_first.names", "device_id")).select("file_name", "_first.*").withColumnRenamed("line_no", "_header_no")
    rows = (filled.join(headers, "file_name", "left").where(F.col("_header_no").isNull() | (F.col("line_no") != F.col("_header_no")))
            .withColumn("_fields", F.split("line", ",", -1)))

    def value(place: int, name: str, dtype: str) -> Column:
        at = F.when(F.col("names").isNull(), F.lit(place)).otherwise(F.array_position("names", name).cast("int"))
        return _typed(F.get("_fields", at - 1), dtype).alias(name)

    return rows.select("file_name", "line_no", *(value(i, f.name, f.dataType.simpleString()) for i, f in enumerate(STAGING.fields, 1)),
                       F.col("names").isNotNull().alias("has_header"))
