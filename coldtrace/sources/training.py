"""Labelled training sets for the device classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_training_set(spark: SparkSession, path: str, features: tuple[str, ...], target: str,
                      fmt: str = "csv") -> DataFrame:
    """Read a training set and keep the named feature columns and the label.

    CSV files have a header and their column types are inferred, as training
    sets come from outside the pipeline; features are cast to double and the
    label to int.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", True).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return raw.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(target).cast("int").alias(target))
