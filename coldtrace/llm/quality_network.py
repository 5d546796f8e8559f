"""Quality scores from a small convolutional network over the bytes of a text.

Every byte is a short learned vector. Filters of 16 bytes slide over the whole text
in steps of 8, so chunks overlap by half; the strongest response of each filter
anywhere in the text is kept, and two small layers combine these into one
probability. The network is written in numpy: it is fitted on a bounded labelled
sample, and the fitted arrays, about 100 KB, go to the tasks that score the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.learning import labelled_sample
from coldtrace.llm.text import quoted, text_bytes, with_fields

STEP = 8  # bytes; a chunk is two steps long
DEPTH = 8  # numbers per byte
FILTERS = 48
HIDDEN = 16
PIECE = 1 << 18  # bytes convolved at a time

# byte vectors; filters over both halves of a chunk and their offsets; hidden layer; output layer
Network = dict[str, np.ndarray]


def new_network(seed: int = 11) -> Network:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    return {"bytes": rng.standard_normal((256, DEPTH)).astype(np.float32), "filters": draw(2 * STEP * DEPTH, FILTERS),
            "offsets": np.zeros(FILTERS, np.float32), "hidden": draw(FILTERS, HIDDEN), "hidden0": np.zeros(HIDDEN, np.float32),
            "out": draw(HIDDEN), "out0": np.zeros(1, np.float32)}


def padded(text: bytes) -> np.ndarray:
    """Byte numbers, filled up with zeros to whole steps and at least one chunk."""
    size = max(2, -(-len(text) // STEP)) * STEP
    return np.frombuffer(text.ljust(size, b"\0"), np.uint8)


def strongest(network: Network, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's largest response over the whole text, and the chunk that gives it."""
    half = STEP * DEPTH
    best = np.full(FILTERS, -np.inf, np.float32)
    where = np.zeros(FILTERS, np.int64)
    for begin in range(0, len(codes) - STEP, PIECE):  # pieces share one step, so no chunk is missed
        steps = network["bytes"][codes[begin:begin + PIECE + STEP]].reshape(-1, half)
        responses = (steps @ network["filters"][:half])[:-1] + (steps @ network["filters"][half:])[1:]
        at = responses.argmax(axis=0)
        value = responses[at, np.arange(FILTERS)]
        where = np.where(value > best, at + begin // STEP, where)
        best = np.maximum(best, value)
    return best + network["offsets"], where


def combine(network: Network, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pooled and hidden activations and the probability of each row of responses."""
    pooled = np.maximum(responses, 0)
    hidden = np.maximum(pooled @ network["hidden"] + network["hidden0"], 0)
    return pooled, hidden, 1 / (1 + np.exp(-np.clip(hidden @ network["out"] + network["out0"], -30, 30)))


def gradients(network: Network, texts: list[np.ndarray], labels: np.ndarray) -> Network:
    """Mean gradient of the log loss; only the chunk that gave a filter's maximum carries it back."""
    found = [strongest(network, codes) for codes in texts]
    pooled, hidden, score = combine(network, np.array([f[0] for f in found]))
    error = ((score - labels) / len(labels)).astype(np.float32)
    into_hidden = np.outer(error, network["out"]) * (hidden > 0)
    into_pool = (into_hidden @ network["hidden"].T) * (pooled > 0)
    spans = np.arange(2 * STEP)
    chunks = np.array([codes[where[:, None] * STEP + spans] for codes, (_, where) in zip(texts, found, strict=True)])
    vectors = network["bytes"][chunks].reshape(len(texts), FILTERS, -1)
    into_vectors = (into_pool[:, :, None] * network["filters"].T).reshape(-1, DEPTH)
    flat = chunks.reshape(-1)
    into_bytes = np.stack([np.bincount(flat, into_vectors[:, d], 256) for d in range(DEPTH)], axis=1)
    return {"bytes": into_bytes, "filters": np.einsum("tf,tfv->vf", into_pool, vectors), "offsets": into_pool.sum(0),
            "hidden": pooled.T @ into_hidden, "hidden0": into_hidden.sum(0), "out": hidden.T @ error, "out0": error.sum(keepdims=True)}


def train(texts: list[bytes], labels: np.ndarray, *, epochs: int = 8, batch: int = 32, rate: float = 0.004, seed: int = 11) -> Network:
    """Fit by Adam over shuffled batches, with a rate that falls to zero."""
    network = new_network(seed)
    rng = np.random.default_rng(seed)
    codes = [padded(t) for t in texts]
    mean, square = ({k: np.zeros_like(v) for k, v in network.items()} for _ in range(2))
    steps = epochs * -(-len(codes) // batch)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(codes))
        for begin in range(0, len(order), batch):
            rows = order[begin:begin + batch]
            step += 1
            for name, slope in gradients(network, [codes[i] for i in rows], labels[rows]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.999 * square[name] + 0.001 * slope ** 2
                move = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)
                network[name] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)
    return network


def fit_quality_network(documents: DataFrame, labels: DataFrame, *, target: str = "quality", chosen: Column | None = None,
                        limit: int = 4_000, seed: int = 11) -> Network:
    """Fit on the whole texts of at most ``limit`` labelled documents; without any, the network stays as drawn."""
    rows = labelled_sample(documents, labels, target, limit, chosen).orderBy("doc_id").toPandas()
    return train([t.encode() for t in rows["text"]], rows["label"].to_numpy(np.float32), seed=seed)


def score_quality(documents: DataFrame, network: Network, *, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, the likelihood that a text is good) and ``predicted`` (1 from ``threshold`` up).

    Columns of these names are replaced. A null text is scored as an empty one.
    """

    @F.arrow_udf("score double, predicted int")
    def scored(texts: pa.Array) -> pa.Array:
        contents = text_bytes(texts)
        responses = np.array([strongest(network, padded(t))[0] for t in contents]).reshape(-1, FILTERS)
        score = combine(network, responses)[2].astype(np.float64)
        return pa.StructArray.from_arrays([pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["score", "predicted"])

    return with_fields(documents, scored(F.col(quoted(text))), ("score", "predicted"))
