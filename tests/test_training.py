"""Training jobs: properties of the fitted trees (no SQL can state them)."""

from __future__ import annotations

import os

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from coldtrace.operators import training
from coldtrace.operators.trees import tree_from_frame, tree_probabilities
from coldtrace.plans import training as jobs
from coldtrace.sources.tables import read_table


def test_each_tree_is_shallow_and_beats_the_majority_class(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    for model in ("shock", "road", "spoilage"):
        tree, node_path, rows = jobs.train_model(spark, tables, model, scratch_dir)
        label = training.EDGE_MODELS[model].label
        assert tree.depth <= 3
        report = training.tree_accuracy(rows, tree, label).first()
        majority = rows.groupBy(label).count().agg(F.max("count")).first()[0] / rows.count()
        assert report["samples"] == rows.count()
        assert report["accuracy"] >= majority - 1e-12
        # The saved node table reproduces the tree exactly.
        reloaded = tree_from_frame(spark.read.parquet(node_path), tree.features)
        again = training.tree_accuracy(rows, reloaded, label).first()
        assert again["accuracy"] == report["accuracy"]


def test_node_table_scores_like_the_learning_library(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "odd")
    wanted = training.EDGE_MODELS["spoilage"]
    model = training.fit_tree(read_table(spark, tables, "spoilage_training"), wanted)
    tree = training.model_to_tree(model, wanted, os.path.join(scratch_dir, "m"))
    ours = read_table(spark, tables, "samples").withColumn("ours", tree_probabilities(tree))
    assembled = VectorAssembler(inputCols=list(wanted.features), outputCol="_features", handleInvalid="keep").transform(ours)
    for r in model.setFeaturesCol("_features").transform(assembled).select("ours", "prediction").collect():
        assert r["ours"][1] == r["prediction"] and abs(sum(r["ours"]) - 1) < 1e-12


def test_leaves_keep_their_own_probabilities(spark, scratch_dir):
    """Made-up labels with shares of ones of 0, 5/7 and 1 along one axis."""
    rows = [(x, 0.0, 9.8, int(i < ones)) for x, ones in ((0.0, 0), (5.0, 5), (10.0, 7)) for i in range(7)]
    df = spark.createDataFrame(rows, "accel_x double, accel_y double, accel_z double, target_shock int")
    wanted = training.EDGE_MODELS["shock"]
    tree = training.model_to_tree(training.fit_tree(df, wanted), wanted, os.path.join(scratch_dir, "three"))
    leaves = sorted(n.probabilities[1] for n in tree.nodes if n.feature < 0)
    assert [round(p, 9) for p in leaves] == [0, round(5 / 7, 9), 1]


def test_labels_of_one_class(spark, scratch_dir):
    for name in ("spoilage", "road"):
        wanted = training.EDGE_MODELS[name]
        df = spark.createDataFrame([(float(i),) * len(wanted.features) + (0,) for i in range(9)],
                                   ", ".join(f"{f} double" for f in wanted.features) + f", {wanted.label} int")
        tree = training.model_to_tree(training.fit_tree(df, wanted), wanted, os.path.join(scratch_dir, name))
        assert [n.probabilities for n in tree.nodes] == [(1.0,) + (0.0,) * (wanted.classes - 1)]


def test_training_reports(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    for job in (jobs.train_shock_tree, jobs.train_road_tree, jobs.train_spoilage_tree):
        row = job(spark, tables, scratch_dir).collect()
        assert len(row) == 1 and 0 <= row[0]["depth"] <= 3 and 0.0 <= row[0]["accuracy"] <= 1.0
    edge = {r["model"]: r for r in jobs.train_edge_models(spark, tables, scratch_dir).collect()}
    assert set(edge) == {"shock", "road", "spoilage"}
    applied = jobs.apply_trained_tree(spark, tables, scratch_dir)
    assert applied.count() == read_table(spark, tables, "samples").count()
    bad = applied.where((F.abs(F.col("p_safe") + F.col("p_spoil") - 1.0) > 1e-12)
                        | (F.col("prediction") != (F.col("p_spoil") > F.col("p_safe")).cast("int")))
    assert bad.count() == 0
