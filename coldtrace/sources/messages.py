"""Landed device messages: ``(topic, payload, arrived_at)``.

Messages land as files (one row per delivered message). Reading keeps the
envelope as it is; decoding is strict (see ``coldtrace.functions.json``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.functions.json import is_object, strict_json
from coldtrace.functions.text import TELEMETRY_TOPIC_PREFIX
from coldtrace.schemas import MESSAGES


def read_messages(messages: DataFrame, topic_prefix: str = TELEMETRY_TOPIC_PREFIX) -> DataFrame:
    """Messages whose topic starts with ``topic_prefix`` (byte-for-byte, case-sensitive)."""
    return messages.where(F.col("topic").startswith(topic_prefix))


def read_message_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed message files with the envelope schema."""
    return spark.read.schema(MESSAGES).format(fmt).load(path)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is exactly one JSON value, with ``_json`` (variant) and is_object.

    Objects with a repeated key are valid JSON (the last value wins), so the
    session is set to accept them.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = messages.withColumn("_parsed", strict_json("payload"))
    # Rows are dropped by exploding a one-element array (empty for invalid JSON)
    # rather than by a filter: a filter on the parsed value would be pushed below
    # this projection and parse every payload a second time.
    kept = (parsed.withColumn("_json", F.explode(F.when(F.col("_parsed").isNotNull(), F.array(F.col("_parsed")))))
                  .drop("_parsed"))
    return kept.withColumn("is_object", is_object(F.col("_json")))
