"""Text likelihood under a hidden Markov language model trained on the corpus.

Latent states emit word classes: each frequent word is a class of its own, other
words share a class with those that end alike. Within a class, a word is as likely
as its count in the corpus. Baum-Welch fits the states on all training texts, whose
classes are stored once. The texts are dealt to slices; after each slice its expected
counts replace those it had before, and the states follow, so two sweeps do the work
of many passes. Tasks add up expected counts, Spark sums them by class, and only sums of
fixed size reach the driver. The scaled forward recursion then gives each text's
exact likelihood.

Counts of the most frequent words go to every task. Counts of all other words stay
in a table, and the rare words of the texts are joined with it.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.text import free_name, quoted, small_batches, spaced_words, text_bytes
from coldtrace.session import new_run_dir

END = b"\n"  # closes every text; no word can look like this
STATES = 8
COMMON = 65_536  # words whose counts every task holds, about 10 MB
OWN = 8_192  # of these, words that are a class of their own
ENDINGS = 2_048  # classes of the other words, by their last three bytes
CLASSES = OWN + ENDINGS
SLICES, SWEEPS = 8, 2
STRETCH = 512  # tokens; in training, longer texts are read in stretches of this length
BATCH_TOKENS = 1_000_000


class States(NamedTuple):
    """Probabilities of the first state, of state to state, and of each class (row) in each state (column)."""

    first: np.ndarray
    moves: np.ndarray
    classes: np.ndarray


class LanguageModel(NamedTuple):
    states: States
    common: dict[bytes, tuple[int, int]]  # word -> class, count
    ending_sizes: np.ndarray  # per class of word endings: tokens + distinct words + 1; 1 for words of their own class
    counts: DataFrame  # key, n: counts of all other words
    tokens: int
    distinct: int


def ending_class(word: bytes) -> int:
    return OWN + zlib.crc32(word[-3:]) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts of the first column, ends included; tasks add up before the shuffle."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in text_bytes(batch.column(0)):
                counts.update(spaced_words(text))
                counts[END] += 1
                if len(counts) > 500_000:
                    yield out()
                    counts.clear()
        if counts:
            yield out()

    return texts.mapInArrow(add_up, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def classes_of(texts: list[list[bytes]], common: dict[bytes, tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all tokens of the texts, one text after the other, and the texts' lengths."""
    codes = [known[0] if (known := common.get(w)) else ending_class(w) for words in texts for w in words]
    return np.array(codes, np.int32), np.array([len(w) for w in texts], np.int64)


class Batch:
    """Texts side by side, the longest first, so that one step of a recursion serves all that reach so far."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        self.codes = codes
        self.likelihood = 0.0  # natural log over all texts, set by `expected_counts`
        self.order = np.argsort(-lengths, kind="stable")
        self.starts = (np.cumsum(lengths) - lengths)[self.order]
        ordered = lengths[self.order]
        self.longest = int(ordered[0]) if len(ordered) else 0
        self.active = np.searchsorted(-ordered, -np.arange(self.longest), side="left")  # texts longer than t

    def forward(self, states: States, keep: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
        """Natural log likelihood of each text; with ``keep``, also the scaled state weights and scales per token."""
        likelihood = np.zeros(len(self.order))
        weights = np.empty((len(self.codes), STATES), np.float32) if keep else None
        scales = np.empty(len(self.codes), np.float32) if keep else None
        now = np.broadcast_to(states.first, (len(self.order), STATES))
        for t in range(self.longest):
            n = self.active[t]
            at = self.starts[:n] + t
            now = (now[:n] @ states.moves if t else now[:n]) * states.classes[self.codes[at]]
            scale = now.sum(axis=1)
            now = now / scale[:, None]
            likelihood[:n] += np.log(scale)
            if keep:
                weights[at], scales[at] = now, scale
        result = np.empty_like(likelihood)
        result[self.order] = likelihood
        return result, weights, scales

    def expected_counts(self, states: States) -> States:
        """Baum-Welch: expected first states, moves and classes per state over all texts."""
        likelihood, weights, scales = self.forward(states, keep=True)
        self.likelihood = float(likelihood.sum())
        moves = np.zeros((STATES, STATES))
        after = np.ones((0, STATES))
        for t in range(self.longest - 1, -1, -1):
            n = self.active[t]
            at = self.starts[:n] + t
            before = np.ones((n, STATES), np.float32)  # texts that end here
            if len(after):
                m = len(after)
                ahead = at[:m] + 1
                pulled = after * states.classes[self.codes[ahead]] / scales[ahead][:, None]
                moves += weights[at[:m]].T @ pulled
                before[:m] = pulled @ states.moves.T
            after = before
            weights[at] *= before
        classes = np.stack([np.bincount(self.codes, weights[:, s], CLASSES) for s in range(STATES)], axis=1)
        return States(weights[self.starts].sum(axis=0, dtype=np.float64), moves * states.moves, classes)


def reestimated(counts: States) -> States:
    """Probabilities from expected counts, smoothed so that no class is impossible in any state."""
    overall = counts.classes.sum(axis=1, keepdims=True) + 0.5
    classes = counts.classes + 20 * overall / overall.sum()
    moves = counts.moves + 0.1
    first = counts.first + 0.1
    return States((first / first.sum()).astype(np.float32), (moves / moves.sum(axis=1, keepdims=True)).astype(np.float32),
                  (classes / classes.sum(axis=0)).astype(np.float32))


def first_guess(codes: np.ndarray, lengths: np.ndarray, rounds: int = 40, seed: int = 5) -> States:
    """States fitted to a few texts, each state starting from texts unlike those of the others."""
    rng = np.random.default_rng(seed)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.zeros((len(lengths), CLASSES), np.float32)
    np.add.at(counts, (owner, codes), 1)
    shares = np.sqrt(counts / np.maximum(lengths, 1)[:, None])
    chosen = [int(lengths.argmax())] if len(lengths) else []
    while len(chosen) < min(STATES, len(lengths)):
        chosen.append(int((shares @ shares[chosen].T).max(axis=1).argmin()))
    near = (shares @ shares[chosen].T).argmax(axis=1) if chosen else np.zeros(0, int)
    classes = np.stack([counts[near == s].sum(axis=0) for s in range(STATES)], axis=1) + rng.random((CLASSES, STATES)) * 0.01
    states = reestimated(States(np.ones(STATES), np.eye(STATES) * 20 + 1, classes))
    batch = Batch(codes, lengths)
    for _ in range(rounds if len(codes) else 0):
        states = reestimated(batch.expected_counts(states))
    return states


def store_classes(texts: DataFrame, common: dict[bytes, tuple[int, int]], path: str) -> DataFrame:
    """Write the classes of every text's tokens, as 16-bit numbers, and the ``slice`` that a hash gives the text."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [classes_of([[*spaced_words(text), END]], shared.value)[0].astype(np.uint16).tobytes() for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["slice", "classes"])

    part = F.pmod(F.xxhash64("text"), F.lit(SLICES)).cast("int").alias("slice")
    texts.select(part, "text").mapInArrow(coded, "slice int, classes binary").write.partitionBy("slice").parquet(path)
    return texts.sparkSession.read.schema("classes binary, slice int").parquet(path)


def _side_by_side(batches: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    """Stored texts in groups of about ``BATCH_TOKENS`` tokens."""
    held, lengths, size = [], [], 0
    for text in (text for batch in batches for text in batch.column(0).to_pylist()):
        held.append(np.frombuffer(text, np.uint16))
        n = len(held[-1])
        lengths += [STRETCH] * (n // STRETCH) + [n % STRETCH] * (n % STRETCH > 0)
        size += n
        if size >= BATCH_TOKENS:
            yield Batch(np.concatenate(held).astype(np.int32), np.array(lengths))
            held, lengths, size = [], [], 0
    if held:
        yield Batch(np.concatenate(held).astype(np.int32), np.array(lengths))


def summed_counts(classes: DataFrame, states: States) -> np.ndarray:
    """Expected counts over all stored texts: a row for each class, for moves from each state, and for first states."""
    shared = classes.sparkSession.sparkContext.broadcast(tuple(states))
    names = [f"s{s}" for s in range(STATES)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + STATES + 1, STATES))
        for batch in _side_by_side(batches):
            found = batch.expected_counts(States(*shared.value))
            total += np.concatenate([found.classes, found.moves, found.first[None]])
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, s]) for s in range(STATES))], ["row", *names])

    summed = classes.select("classes").mapInArrow(expect, "row long, " + ", ".join(f"{n} double" for n in names)).groupBy("row").agg(*(F.sum(n).alias(n) for n in names))
    total = np.zeros((CLASSES + STATES + 1, STATES))
    for row in summed.collect():  # at most CLASSES + STATES + 1 rows
        total[row[0]] = row[1:]
    shared.unpersist()
    return total


def spread_texts(texts: DataFrame, count: int) -> list[str]:
    """``count`` distinct texts chosen by a hash over all rows, whatever their order."""
    keyed = texts.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    keys = [r.key for r in keyed.select("key").distinct().orderBy("key").limit(count).collect()]
    rows = keyed.where(F.col("key").isin(keys)).groupBy("key").agg(F.min(F.substring("text", 1, 20_000)).alias("text")).collect()
    return [r.text for r in sorted(rows)]


def fit_states(classes: DataFrame, states: States, sweeps: int = SWEEPS) -> States:
    """Follow the expected counts of all slices, each counted anew in every sweep and the states updated after each."""
    counts = np.zeros((SLICES, CLASSES + STATES + 1, STATES))
    for _ in range(sweeps):
        for part in range(SLICES):
            counts[part] = summed_counts(classes.where(F.col("slice") == part), states)
            total = counts.sum(axis=0)
            states = reestimated(States(total[-1], total[CLASSES:-1], total[:CLASSES]))
    return states


def fit_language_model(documents: DataFrame, *, text: str = "text", warm_texts: int = 400) -> LanguageModel:
    """Count words and fit the states on all given documents.

    A null text is an empty one and counts as its end alone. The first guess comes
    from ``warm_texts`` distinct texts spread over all rows, of which it reads 20,000 characters
    at most; then every text counts, whole, in each of two sweeps. Word counts and classes are written to the
    session's shared folder.
    """
    spark = documents.sparkSession
    texts = small_batches(documents, rows=10_000).select(F.col(quoted(text)).alias("text"))
    folder = new_run_dir(spark, "word-counts")
    count_words(texts).write.parquet(f"{folder}/counts.parquet")
    counts = spark.read.parquet(f"{folder}/counts.parquet")
    top = counts.orderBy(F.col("word") != END, F.desc("n"), "word").limit(COMMON).collect()
    common = {bytes(r.word): (i if i < OWN else ending_class(r.word), r.n) for i, r in enumerate(top)}
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ending = F.crc32(F.substring("word", -3, 3)) % ENDINGS
    sizes = np.ones(CLASSES)
    for row in counts.groupBy(ending.alias("ending")).agg(F.sum("n") + F.count("*")).collect():  # at most ENDINGS rows
        sizes[OWN + row[0]] += row[1]
    for word, (code, n) in common.items():
        if code < OWN:
            sizes[ending_class(word)] -= n + 1
    warm = [[*spaced_words(t.encode()), END] for t in spread_texts(texts, warm_texts)]
    states = fit_states(store_classes(texts, common, f"{folder}/classes.parquet"), first_guess(*classes_of(warm, common)))
    rest = counts.select(F.xxhash64("word").alias("key"), "n")
    return LanguageModel(states, common, sizes, rest, total[0], total[1])


def score_likelihood(documents: DataFrame, model: LanguageModel, *, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add the likelihood of every whole text.

    New columns: ``n_tokens`` (words and an end), ``n_known`` (tokens that the training
    texts have), ``base_score`` (log10 probability by word frequency alone, with one
    added to each count) and ``score`` (log10 probability under the model; a word that
    training never saw counts as one added word of its class). Columns of these names are
    replaced, and of the others only those in ``keep`` stay, if it is given. A null text is an empty one.
    Repeated rows are each scored.
    """
    spark = documents.sparkSession
    own, counted = np.array([*model.common.values(), (0, 0)]).T  # classes and counts; the last stands for all other words
    numbers = {word: i for i, word in enumerate(model.common)}
    shared = spark.sparkContext.broadcast((tuple(model.states), numbers, own, np.log10(counted + 1), np.log10(model.ending_sizes)))
    key, found = free_name(documents.columns, "row_key"), free_name(documents.columns, "found")

    @F.arrow_udf("n_tokens long, n_known long, counted double, score double, rare array<long>")
    def scored(texts: pa.Array) -> pa.Array:
        states, numbers, own, logs, sizes = shared.value
        rows, codes = [], []
        for text in text_bytes(texts):
            words = [*spaced_words(text), END]
            number = np.array([numbers.get(w, -1) for w in words])
            rare = np.flatnonzero(number < 0).tolist()
            classes = own[number]
            classes[rare] = [ending_class(words[i]) for i in rare]
            codes.append(classes.astype(np.int32))
            within = logs[number][classes >= OWN].sum() - sizes[classes].sum()
            rows.append((len(words), len(words) - len(rare), logs[number].sum(), within, [_signed(xxhash.xxh64_intdigest(words[i], 42)) for i in rare]))
        if rows:
            likelihood = Batch(np.concatenate(codes), np.array([len(c) for c in codes])).forward(States(*states))[0] / math.log(10)
            rows = [(*row[:3], row[3] + of_classes, row[4]) for row, of_classes in zip(rows, likelihood, strict=True)]
        types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
        columns = zip(*rows, strict=True) if rows else [()] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["n_tokens", "n_known", "counted", "score", "rare"])

    # Written once, so that both uses below see the same rows under the same keys.
    folder = new_run_dir(spark, "likelihood")
    others = [c for c in keep or documents.columns if c.lower() not in ("n_tokens", "n_known", "base_score", "score")]
    small_batches(documents, rows=10_000).select(F.struct(*map(quoted, others)).alias("row"), F.monotonically_increasing_id().alias(key),
                     scored(F.col(quoted(text))).alias(found)).write.parquet(f"{folder}/scored.parquet")
    rows = spark.read.parquet(f"{folder}/scored.parquet").select("row", key, f"{found}.*")
    rare = rows.select(key, F.explode("rare").alias("key")).join(model.counts, "key", "left")
    added = rare.groupBy(key).agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more"), F.count("n").alias("seen"))
    smoothed = math.log10(model.tokens + model.distinct + 1)
    more, seen = F.coalesce("more", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    return rows.join(added, key, "left").select(
        *(F.col("row")[c].alias(c) for c in others), "n_tokens", (F.col("n_known") + seen).alias("n_known"),
        (F.col("counted") + more - F.col("n_tokens") * smoothed).alias("base_score"), (F.col("score") + more).alias("score"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
