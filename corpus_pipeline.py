"""From raw documents to token ids: filter, deduplicate, decontaminate, mask secrets, encode.

Every stage takes the session, the documents that the stage before it kept and the
folder of tables, which also holds ``labels`` and ``benchmark``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.llm.decontamination import find_benchmark_text
from coldtrace.llm.near_duplicates import near_duplicate_groups
from coldtrace.llm.pieces import encode_documents
from coldtrace.llm.secrets import fit_secret_chain, tag_secrets
from coldtrace.llm.toxicity import fit_toxicity, score_toxicity
from coldtrace.session import new_run_dir
from coldtrace.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model, fitted on the labelled ones, finds toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group: one with the smallest id, or any where none has an id."""
    grouped = near_duplicate_groups(docs)
    return grouped.where("doc_id <=> component_id").dropDuplicates(["component"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that share ten or more consecutive words with a benchmark item, or a shorter item whole."""
    found = find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("items") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every credential; all documents stay, with ``n_chars`` of the new text."""
    masked = tag_secrets(docs, fit_secret_chain(docs), mask="<secret>")
    changed = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", changed).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encode_documents(docs).select("doc_id", "lang", "source", "pieces", "restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the session's shared folder and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}.parquet")
        docs = spark.read.parquet(f"{folder}/stage-{number}.parquet")
    return docs
