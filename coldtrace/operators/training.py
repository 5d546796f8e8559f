"""Fitting the device classifiers and turning them into node tables.

Training is MLlib's distributed decision tree (depth at most 3, binary
``value <= threshold`` splits). The fitted model is saved with MLlib's own
persistence, whose node data is a Parquet table; that table is read back into a
``coldtrace.operators.trees.Tree``, saved as a plain node table and applied as a
column expression, so scoring needs no learning library.

Two-class models are fitted as regression trees on the 0/1 label: variance is
then half the Gini impurity, so the splits are the same, and a leaf's mean is
its share of ones. MLlib's classification trees would merge neighbouring leaves
that predict the same class, and lose the probabilities a threshold needs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldtrace.operators.trees import Node, Tree, tree_probabilities

MAX_DEPTH = 3
MAX_BINS = 256  # candidate thresholds per feature
SEED = 42


class EdgeModel(NamedTuple):
    features: tuple[str, ...]
    label: str
    classes: int


EDGE_MODELS = {
    "shock": EdgeModel(("accel_x", "accel_y", "accel_z"), "target_shock", 2),
    "road": EdgeModel(("accel_x", "accel_y", "accel_z"), "target_road", 3),
    "spoilage": EdgeModel(("temp_c", "humidity"), "target_spoilage", 2),
}


def fit_tree(df: DataFrame, wanted: EdgeModel, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS, seed: int = SEED):
    """Fit a tree on every row (repeats included, no hold-out); returns MLlib's model."""
    assembled = VectorAssembler(inputCols=list(wanted.features), outputCol="_features", handleInvalid="keep").transform(
        df.withColumn("_label", F.col(wanted.label).cast("double")))
    learner = DecisionTreeRegressor if wanted.classes == 2 else DecisionTreeClassifier
    return learner(featuresCol="_features", labelCol="_label", maxDepth=max_depth, maxBins=max_bins, seed=seed).fit(assembled)


def model_to_tree(model, wanted: EdgeModel, model_path: str) -> Tree:
    """Save ``model`` to ``model_path`` and rebuild its node table from the saved node data.

    A tree of depth d has at most 2^(d+1) - 1 nodes, so the node data is tiny. Classes
    that the training rows lack have probability 0.
    """
    model.write().overwrite().save(model_path)
    rows = SparkSession.getActiveSession().read.parquet(f"{model_path}/data").orderBy("id").collect()
    nodes = []
    for r in rows:
        if r["leftChild"] >= 0:
            split = r["split"]
            nodes.append(Node(r["id"], split["featureIndex"], float(split["leftCategoriesOrThreshold"][0]),
                              r["leftChild"], r["rightChild"], ()))
            continue
        if isinstance(model, DecisionTreeRegressionModel):
            probabilities = [1.0 - r["prediction"], r["prediction"]]
        else:
            probabilities = [float(v) / sum(r["impurityStats"]) for v in r["impurityStats"]]
        probabilities += [0.0] * (wanted.classes - len(probabilities))
        nodes.append(Node(r["id"], -1, float("nan"), -1, -1, tuple(probabilities)))
    return Tree(wanted.features, wanted.classes, tuple(nodes))


def predicted_class(probabilities: Column) -> Column:
    """Index of the most probable class (the first one on a tie)."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def tree_accuracy(df: DataFrame, tree: Tree, label: str) -> DataFrame:
    """(samples, accuracy) of a node table on labelled rows."""
    pred = predicted_class(tree_probabilities(tree))
    return df.agg(F.count(F.lit(1)).alias("samples"),
                  F.avg((pred == F.col(label).cast("int")).cast("double")).alias("accuracy"))
