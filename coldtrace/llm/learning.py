"""Labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``: splits documents for training and held-out use."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")), F.lit(0)) % parts


def labelled_sample(documents: DataFrame, labels: DataFrame, target: str, limit: int,
                    chosen: Column | None = None) -> DataFrame:
    """At most ``limit`` documents with their label, as ``doc_id``, ``text`` and ``label`` (double).

    The sample is drawn by a hash of the id, so it is the same on every run.
    ``chosen`` narrows the labels that may be used. Labels or documents without an
    id or a label are left out; of repeated ids, the smallest label and text count.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull())
    if chosen is not None:
        usable = usable.where(chosen)
    drawn = (usable.groupBy("doc_id").agg(F.min(target).cast("double").alias("label"))
             .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(limit))
    # At most `limit` short rows, so the broadcast has a fixed bound.
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(drawn), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")))
