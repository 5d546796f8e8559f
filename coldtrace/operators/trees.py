"""Decision trees held as data and applied as Spark column expressions.

A tree is a node table: every inner node tests one feature as
``value <= threshold`` (true goes left), every leaf holds class probabilities.
Applying a tree folds the table into one nested ``CASE WHEN`` that returns the
leaf's probability array, so scoring stays inside whole-stage code generation
and needs no learning library. A null or NaN value fails every test and takes
the right branch, as the device's C code does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Node:
    node_id: int
    feature: int          # index into the tree's features; -1 for a leaf
    threshold: float      # NaN for a leaf
    left: int             # child node ids; -1 for a leaf
    right: int
    probabilities: tuple[float, ...]


@dataclass(frozen=True)
class Tree:
    features: tuple[str, ...]
    classes: int
    nodes: tuple[Node, ...]     # nodes[0] is the root

    def node(self, node_id: int) -> Node:
        return self._index()[node_id]

    def _index(self) -> dict[int, Node]:
        return {n.node_id: n for n in self.nodes}

    @property
    def depth(self) -> int:
        index = self._index()

        def walk(nid: int) -> int:
            n = index[nid]
            return 0 if n.feature < 0 else 1 + max(walk(n.left), walk(n.right))

        return walk(self.nodes[0].node_id)


def leaf(*probabilities: float):
    """Nested form of a leaf, for writing trees by hand."""
    return ("leaf", tuple(float(p) for p in probabilities))


def split(feature: int, threshold: float, left, right):
    """Nested form of an inner node: ``features[feature] <= threshold`` goes left."""
    return ("split", feature, float(threshold), left, right)


def tree_from_nested(features: tuple[str, ...], nested) -> Tree:
    """Number a nested split/leaf description depth-first into a node table."""
    nodes: list[Node] = []

    def build(item) -> int:
        nid = len(nodes)
        nodes.append(None)  # reserve the id so the root is node 0
        if item[0] == "leaf":
            nodes[nid] = Node(nid, -1, float("nan"), -1, -1, item[1])
        else:
            _, feat, thr, lft, rgt = item
            left_id = build(lft)
            right_id = build(rgt)
            nodes[nid] = Node(nid, feat, thr, left_id, right_id, ())
        return nid

    build(nested)
    classes = max(len(n.probabilities) for n in nodes)
    return Tree(tuple(features), classes, tuple(nodes))


def tree_probabilities(tree: Tree, inputs: list[Column] | None = None) -> Column:
    """``array<double>`` of class probabilities of the leaf each row reaches."""
    cols = inputs if inputs is not None else [F.col(f) for f in tree.features]
    index = tree._index()

    def fold(nid: int) -> Column:
        n = index[nid]
        if n.feature < 0:
            return F.array(*[F.lit(float(p)) for p in n.probabilities])
        test = cols[n.feature] <= F.lit(n.threshold)
        return F.when(test, fold(n.left)).otherwise(fold(n.right))

    return fold(tree.nodes[0].node_id)


NODE_TABLE_SCHEMA = T.StructType([
    T.StructField("node_id", T.IntegerType(), False),
    T.StructField("feature", T.StringType(), True),
    T.StructField("threshold", T.DoubleType(), True),
    T.StructField("left", T.IntegerType(), True),
    T.StructField("right", T.IntegerType(), True),
    T.StructField("probabilities", T.ArrayType(T.DoubleType()), True),
])


def tree_to_rows(tree: Tree) -> list[tuple]:
    rows = []
    for n in tree.nodes:
        if n.feature < 0:
            rows.append((n.node_id, None, None, None, None, [float(p) for p in n.probabilities]))
        else:
            rows.append((n.node_id, tree.features[n.feature], float(n.threshold), n.left, n.right, None))
    return rows


def tree_to_frame(spark: SparkSession, tree: Tree) -> DataFrame:
    """The node table as a DataFrame (one row per node), ready to be saved."""
    return spark.createDataFrame(tree_to_rows(tree), NODE_TABLE_SCHEMA)


def tree_from_frame(nodes: DataFrame, features: tuple[str, ...] | None = None) -> Tree:
    """Load a saved node table. A depth-3 tree has at most 15 nodes."""
    rows = sorted(nodes.collect(), key=lambda r: r["node_id"])
    feats = list(features or [])
    for r in rows:
        if r["feature"] is not None and r["feature"] not in feats:
            feats.append(r["feature"])
    out = []
    for r in rows:
        if r["feature"] is None:
            out.append(Node(r["node_id"], -1, float("nan"), -1, -1, tuple(r["probabilities"])))
        else:
            out.append(Node(r["node_id"], feats.index(r["feature"]), r["threshold"], r["left"], r["right"], ()))
    root_first = sorted(out, key=lambda n: (n.node_id != rows[0]["node_id"], n.node_id))
    classes = max(len(n.probabilities) for n in out)
    return Tree(tuple(feats), classes, tuple(root_first))
