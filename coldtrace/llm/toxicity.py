"""Toxicity scores from gradient-boosted trees over dense text features.

The features say how dense insults are, how close they stand to a second person,
and how much the text shouts, punctuates or disguises words. The lexicon holds common
insults and the beginnings of further words, learned from labelled texts in any
language, so that inflected forms count. Trees are fitted on a bounded labelled sample, and an isotonic curve fitted on other labelled rows
turns their output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from coldtrace.llm.learning import labelled_sample
from coldtrace.llm.near_duplicates import near_duplicate_groups
from coldtrace.llm.text import plain_words, quoted, small_batches, text_bytes, with_fields

# Common insults in English, German, French and Spanish.
INSULTS = """
    bastard bitch clown coward creep cretin crap damn despicable dickhead disgusting dumb dumbass fool freak garbage
    idiot idiotic idiots imbecile jerk liar loser losers lunatic maggot moron moronic morons pathetic pig psycho rat
    retard scum scumbag shit shut slut stupid trash twat ugly useless vermin whore worthless
    abschaum arschloch dumm dummkopf hurensohn idioten mistkerl schwachkopf trottel versager wertlos
    abruti connard connasse crétin imbécile merde ordure pathétique raté salaud salope stupide
    asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil inútil mierda patético perdedor
""".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton vous votre tú ti usted vosotros".split()

FEATURES = ("insults_per_word", "insults", "distinct_insults", "near_second_person_per_word", "hidden_insults_per_word",
            "second_person_per_word", "capitals_per_char", "exclamations_per_char", "marks_per_char",
            "disguised_words_per_word", "longest_capitals_run")

# Characters written for letters: 0 o, 1 i, 3 e, 4 a, 5 s, 7 t, @ a, $ s, ! i.
_UNDISGUISED = bytes.maketrans(b"013457@$!", b"oieastasi")
_DISGUISED = re.compile(rb"[a-zA-Z][0134578@$*!]+[a-zA-Z]")
_CAPITALS = re.compile(rb"[A-Z][A-Z !?.,']{7,}")
_NOT_UPPER = bytes(set(range(256)) - set(range(65, 91)))
_NOT_MARKS = bytes(set(range(256)) - set(b".,;:!?\"'()*#$%&-"))


STEM_BYTES = range(4, 9)

# Insults as whole words; first four bytes of learned stems -> the stems.
Lexicon = tuple[frozenset[bytes], dict[bytes, tuple[bytes, ...]]]


def lexicon(insults: Iterable[str], stems: Iterable[bytes]) -> Lexicon:
    by_head: dict[bytes, tuple[bytes, ...]] = {}
    for stem in stems:
        by_head[stem[:4]] = (*by_head.get(stem[:4], ()), stem)
    return frozenset(w.encode() for w in insults), by_head


def describe(text: bytes, known: Lexicon, persons: frozenset[bytes], reach: int = 5) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one text."""
    words = plain_words(text)
    insults, stems = known
    n, size = max(len(words), 1), max(len(text), 1)
    found = [i for i, w in enumerate(words) if w in insults or w[:4] in stems and w.startswith(stems[w[:4]])]
    spoken = np.array([i for i, w in enumerate(words) if w in persons])
    near = 0
    if found and len(spoken):
        at = np.searchsorted(spoken, found)
        gap = np.minimum(np.abs(spoken[np.minimum(at, len(spoken) - 1)] - found), np.abs(spoken[np.maximum(at - 1, 0)] - found))
        near = int((gap <= reach).sum())
    disguised = len(_DISGUISED.findall(text))
    hidden = sum(w in insults for w in plain_words(text.translate(_UNDISGUISED))) - len(found) if disguised else 0
    return (len(found) / n, float(len(found)), float(len({words[i] for i in found})), near / n, max(hidden, 0) / n,
            len(spoken) / n, len(text.translate(None, _NOT_UPPER)) / size, text.count(b"!") / size,
            len(text.translate(None, _NOT_MARKS)) / size, disguised / n,
            float(max(map(len, _CAPITALS.findall(text)), default=0)))


def toxicity_features(documents: DataFrame, known: Lexicon, text: str = "text") -> DataFrame:
    """Add the columns ``FEATURES``; a null text counts as empty."""
    persons = frozenset(w.encode() for w in SECOND_PERSON)

    @F.arrow_udf(", ".join(f"{name} double" for name in FEATURES))
    def described(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(describe(t, known, persons) for t in text_bytes(texts)), strict=True)) or [()] * len(FEATURES)
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], list(FEATURES))

    return with_fields(small_batches(documents), described(F.col(quoted(text))), FEATURES)


@F.arrow_udf(ArrayType(BinaryType()))
def _stems(texts: pa.Array) -> pa.Array:
    found = []
    for text in text_bytes(texts):
        words = set(plain_words(text))
        found.append(list({w[:size] for w in words for size in STEM_BYTES if len(w) >= size}))
    return pa.array(found, pa.list_(pa.binary()))


def learn_stems(sample: DataFrame, *, least: int = 4, purity: float = 0.95) -> list[bytes]:
    """Word beginnings that mark toxic texts of a labelled sample (columns ``doc_id``, ``text``, ``label``).

    Equal and nearly equal texts with one label count as one. A candidate occurs in
    ``least`` toxic texts or more, and at least ``purity`` of the texts that have it are toxic. Of those, each next stem is the one that explains most
    toxic texts not explained yet, down to ``least``; words that merely come along with
    insults explain nothing new and stay out.
    """
    once = near_duplicate_groups(sample).groupBy("component_id", "label").agg(
        F.min_by("text", "doc_id").alias("text"), F.min("doc_id").alias("doc_id"))
    listed = once.select("doc_id", "label", F.explode(_stems("text")).alias("stem"))
    counted = listed.groupBy("stem").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
    pure = counted.where((F.col("toxic") >= least) & (F.col("toxic") >= purity * F.col("texts"))).select("stem")
    marked = listed.where("label > 0").join(pure, "stem").groupBy("stem").agg(F.collect_set("doc_id").alias("ids"))
    left = {bytes(r.stem): set(r.ids) for r in marked.collect()}  # bounded by the sample
    chosen = []
    while left:
        stem = max(left, key=lambda s: (len(left[s]), -len(s), s))
        explained = left.pop(stem)
        if len(explained) < least:
            break
        chosen.append(stem)
        left = {s: rest for s, ids in left.items() if len(rest := ids - explained) >= least}
    return chosen


class ToxicityModel(NamedTuple):
    """Fitted trees and their calibration curve; ``constant`` instead where the labels hold one class only."""

    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    constant: float
    known: Lexicon


def _vector(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)


def _with_margin(trees: GBTClassificationModel, vectors: DataFrame) -> DataFrame:
    return trees.transform(vectors).withColumn("margin", vector_to_array("rawPrediction")[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, target: str = "toxic", chosen: Column | None = None,
                 limit: int = 10_000, insults: Iterable[str] = tuple(INSULTS)) -> ToxicityModel:
    """Fit on at most ``limit`` labelled documents: three quarters for the trees, the rest for the curve.

    With labels of one class every score is that class; without labels it is 0.
    """
    sample = labelled_sample(documents, labels, target, limit, chosen).persist()
    known = lexicon(insults, learn_stems(sample))
    # Bounded: `limit` rows of a dozen numbers.
    rows = toxicity_features(sample, known).select("doc_id", "label", *FEATURES).toPandas()
    sample.unpersist()
    if rows["label"].nunique() < 2:
        return ToxicityModel(None, None, float(rows["label"].max()) if len(rows) else 0.0, known)
    # By class and then by hashed id, so that each part holds its share of both classes.
    rows["order"] = pd.util.hash_array(rows.pop("doc_id").to_numpy())
    rows = rows.sort_values(["label", "order"], ignore_index=True).drop(columns="order")
    spark = documents.sparkSession
    training, calibration = (_vector(spark.createDataFrame(part).coalesce(2))
                             for part in (rows[rows.index % 4 > 0], rows[rows.index % 4 == 0]))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=7).fit(training)
    curve = IsotonicRegression(featuresCol="margin").fit(_with_margin(trees, calibration).select("label", "margin"))
    return ToxicityModel(trees, curve, 0.0, known)


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1, the likelihood that a text is toxic) and ``predicted`` (1 from ``threshold`` up).

    Columns of these names are replaced. A null text is scored as an empty one.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(quoted(text)).alias("text"))
    if model.trees is None:
        scored = rows.withColumn("score", F.lit(model.constant))
    else:
        margins = _with_margin(model.trees, _vector(toxicity_features(rows, model.known)))
        scored = model.curve.transform(margins.select("row", "margin")).withColumn(
            "score", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)))
    others = [F.col("row")[c].alias(c) for c in documents.columns if c.lower() not in ("score", "predicted")]
    return scored.select(*others, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
