"""Training jobs for the three device classifiers, and scoring with a trained node table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.operators import training
from coldtrace.operators.trees import tree_probabilities, tree_to_frame
from coldtrace.session import new_run_dir
from coldtrace.sources.tables import read_table

_TABLES = {"shock": "shock_training", "road": "road_training", "spoilage": "spoilage_training"}


def train_model(spark: SparkSession, tables_dir: str, model: str, out_dir: str | None = None):
    """Fit one device model; save the MLlib model and its node table under ``out_dir``.

    Returns (tree, node_table_path, labelled rows).
    """
    wanted = training.EDGE_MODELS[model]
    rows = read_table(spark, tables_dir, _TABLES[model])
    fitted = training.fit_tree(rows, wanted)
    target = out_dir or new_run_dir(spark, f"train_{model}")
    tree = training.model_to_tree(fitted, wanted, f"{target}/{model}_mllib")
    node_path = f"{target}/{model}_nodes.parquet"
    tree_to_frame(spark, tree).write.mode("overwrite").parquet(node_path)
    return tree, node_path, rows


def _report(spark: SparkSession, tables_dir: str, model: str, out_dir: str | None) -> DataFrame:
    tree, _, rows = train_model(spark, tables_dir, model, out_dir)
    return training.tree_accuracy(rows, tree, training.EDGE_MODELS[model].label).select(
        F.col("samples").cast("long"), F.lit(tree.depth).cast("int").alias("depth"), "accuracy")


def train_shock_tree(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the shock classifier; (samples, depth, training accuracy)."""
    return _report(spark, tables_dir, "shock", out_dir)


def train_road_tree(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the three-class road-surface classifier; (samples, depth, training accuracy)."""
    return _report(spark, tables_dir, "road", out_dir)


def train_spoilage_tree(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the spoilage classifier; (samples, depth, training accuracy)."""
    return _report(spark, tables_dir, "spoilage", out_dir)


def train_edge_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit all three device models; one row per model with samples and training accuracy."""
    target = out_dir or new_run_dir(spark, "train_edge_models")
    parts = []
    for model in ("shock", "road", "spoilage"):
        tree, _, rows = train_model(spark, tables_dir, model, target)
        parts.append(training.tree_accuracy(rows, tree, training.EDGE_MODELS[model].label).select(
            F.lit(model).alias("model"), F.col("samples").cast("long"), "accuracy"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def apply_trained_tree(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the spoilage tree, then score every raw sample with its node table (no learning library)."""
    tree, _, _ = train_model(spark, tables_dir, "spoilage", out_dir)
    probs = tree_probabilities(tree)
    samples = read_table(spark, tables_dir, "samples")
    return (samples.withColumn("_p", probs)
            .select("device_id", "boot_no", "uptime_ms",
                    F.element_at("_p", 1).alias("p_safe"), F.element_at("_p", 2).alias("p_spoil"))
            .withColumn("prediction", (F.col("p_spoil") > F.col("p_safe")).cast("int")))
