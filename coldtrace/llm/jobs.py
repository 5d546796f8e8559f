"""The text operators applied to a folder of tables: each job takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.llm.decontamination import find_benchmark_text
from coldtrace.llm.language_model import fit_language_model, score_likelihood
from coldtrace.llm.learning import remainder
from coldtrace.llm.licenses import find_licenses
from coldtrace.llm.near_duplicates import near_duplicate_groups
from coldtrace.llm.personal_data import fit_personal_data, tag_personal_data
from coldtrace.llm.phrases import mine_phrases
from coldtrace.llm.pieces import encode_documents
from coldtrace.llm.quality_network import fit_quality_network, score_quality
from coldtrace.llm.quality_rules import apply_quality_rules, fit_quality_rules
from coldtrace.llm.secrets import fit_secret_chain, tag_secrets
from coldtrace.llm.toxicity import fit_toxicity, score_toxicity
from coldtrace.llm.web_archive import read_archives, write_archives
from coldtrace.session import new_run_dir
from coldtrace.sources.tables import read_table


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, marked ``held_out``, lends no labels."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, tables, "labels"), chosen=remainder("doc_id", 5) != 0)
    return score_toxicity(documents, model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = find_benchmark_text(read_table(spark, tables, "documents").select("doc_id", "text"),
                                read_table(spark, tables, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    return near_duplicate_groups(read_table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", "fingerprint", "component_id")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether fixed limits and learned rules keep it."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    rules = fit_quality_rules(documents, read_table(spark, tables, "labels"))
    return apply_quality_rules(documents, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "rule", "kept")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases in every document, their places, and the licences that it names or quotes."""
    found = find_licenses(read_table(spark, tables, "documents").select("doc_id", "text"))
    joined = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform("phrases", lambda m: m["first"])
    every = F.concat("phrases", "notices")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(F.col("phrases")).alias("base_labels"), joined(every).alias("labels"),
        F.coalesce(F.array_max(F.transform(every, lambda m: m["share"])), F.lit(0.0)).alias("score"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every web page written to WARC archives in the shared folder and read back from them."""
    archives = write_archives(read_table(spark, tables, "pages"), new_run_dir(spark, "archives"))
    return read_archives(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a quarter of the documents, marked ``held_out``, lends no labels."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    network = fit_quality_network(documents, read_table(spark, tables, "labels"), chosen=remainder("doc_id", 4) != 2)
    return score_quality(documents, network).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def text_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Likelihood of every document under a model of the others; a seventh, marked ``held_out``, is not learned from."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    model = fit_language_model(documents.where(remainder("doc_id", 7) != 2))
    return score_likelihood(documents, model, keep=["doc_id"]).select(
        "doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: how many of each pattern, and all spans with those that the chain model adds."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return _span_counts(tag_secrets(documents, fit_secret_chain(documents)), "secrets", ("assign", "access", "hex"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its very text."""
    encoded = encode_documents(read_table(spark, tables, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "restored")


def strong_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words most rarely stand apart."""
    return mine_phrases(read_table(spark, tables, "documents"))


def personal_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: how much of each pattern, and all spans with those that the network adds."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return _span_counts(tag_personal_data(documents, fit_personal_data(documents)), "personal", ("email", "ip", "card", "phone"))


def _span_counts(found: DataFrame, spans: str, patterns: tuple[str, ...]) -> DataFrame:
    """How many spans of each pattern a document has, a digest of these, and all its spans as ``kind:first:last``."""
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda part: F.array_join(F.transform(part, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")
    base = F.filter(spans, lambda s: s["kind"].isin(*patterns))
    return found.select("doc_id", *map(count, patterns), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col(spans)).alias("spans"))
