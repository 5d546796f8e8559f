"""Word splitting and column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 1_000
BATCH_BYTES = 16 << 20

# Bytes of UTF-8 text as words of a-z, 0-9 and every non-ASCII character: A-Z in lower case, the rest a blank.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text of an Arrow column; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) words of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def spaced_words(text: bytes, *, lower: bool = True) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case unless ``lower`` is false."""
    return (text.translate(_LOWER) if lower else text).split()


def small_batches(frame: DataFrame, rows: int = BATCH_ROWS) -> DataFrame:
    """The same frame, once its session hands Python workers at most ``rows`` texts and about ``BATCH_BYTES`` at a time.

    Texts can be long, and Spark's own limits are wide. Lower settings stay, and these stay in the session.
    """
    settings = frame.sparkSession.conf
    for name, most in (("maxRecordsPerBatch", rows), ("maxBytesPerBatch", BATCH_BYTES)):
        name = f"spark.sql.execution.arrow.{name}"
        if not 0 < int(settings.get(name).rstrip("bB")) <= most:
            settings.set(name, str(most))
    return frame


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def free_name(columns: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name in any case."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_fields(frame: DataFrame, result: Column, fields: Iterable[str]) -> DataFrame:
    """Add the named fields of the struct ``result`` as columns; they replace columns of the same name."""
    fields = list(fields)
    new = {f.lower() for f in fields}
    held = free_name(frame.columns, "result")
    return frame.withColumn(held, result).select(
        *(F.col(quoted(c)) for c in frame.columns if c.lower() not in new),
        *(F.col(held)[f].alias(f) for f in fields))
