"""Quality filtering by a learned list of readable threshold rules.

Sequential covering learns the list from labelled documents: a rule is grown one
condition at a time until it holds for low-quality texts only, pruned on rows it
was not grown on, and the rows it covers are set aside before the next rule is
grown. The list is then one conditional expression over text statistics.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from coldtrace.llm.learning import labelled_sample
from coldtrace.llm.text import quoted, spaced_words, text_bytes, with_fields

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_digits", "n_distinct_words")

# What rules are stated over: shares of the counts, so that they mean the same for short and long texts.
SHARES = {
    "words": "n_words",
    "characters per word": "word_chars / greatest(n_words, 1)",
    "symbols per character": "n_symbols / greatest(word_chars, 1)",
    "capitals per character": "n_upper / greatest(word_chars, 1)",
    "digits per character": "n_digits / greatest(word_chars, 1)",
    "repeated lines per line": "n_dup_lines / n_lines",
    "repeated words per word": "n_repeat_words / greatest(n_words, 1)",
    "distinct words per word": "n_distinct_words / greatest(n_words, 1)",
}


class Condition(NamedTuple):
    share: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.share].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"({SHARES[self.share]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = list[Condition]


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that occurs at least twice."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    repeated = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for offset in range(size):
        covered[offset:offset + len(windows)] |= repeated
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def measure(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    words = spaced_words(text, lower=False)
    occurrences = lambda characters: len(text) - len(text.translate(None, characters))
    return (len(words), len(text.translate(None, _SPACES + _CONTINUATION)), occurrences(SYMBOLS),
            repeated_lines(text), repeated_words(words), text.count(b"\n") + 1,
            occurrences(_UPPER), occurrences(_DIGITS), len(set(words)))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _measured(texts: pa.Array) -> pa.Array:
    columns = list(zip(*map(measure, text_bytes(texts)), strict=True)) or [()] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns ``COUNTS``, over whole texts; a null text counts as empty."""
    return with_fields(documents, _measured(F.col(quoted(text))), COUNTS)


def _best_condition(rows: pd.DataFrame, low: np.ndarray, cuts: dict[str, np.ndarray]) -> Condition | None:
    """The condition that gains most information about low-quality rows (FOIL's measure)."""
    before = np.log2(low.mean())
    best, most = None, 1e-9
    for share, thresholds in cuts.items():
        values = rows[share].to_numpy()
        at = np.searchsorted(thresholds, values)  # values <= thresholds[k] have at <= k
        lows = np.cumsum(np.bincount(at[low], minlength=len(thresholds) + 1))[:-1]
        every = np.cumsum(np.bincount(at, minlength=len(thresholds) + 1))[:-1]
        for above, p, n in ((False, lows, every), (True, low.sum() - lows, len(low) - every)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / np.maximum(n, 1)) - before), 0)
            k = int(gain.argmax())
            if gain[k] > most:
                best, most = Condition(share, above, float(thresholds[k])), gain[k]
    return best


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    holds = np.ones(len(rows), bool)
    for condition in rule:
        holds &= condition.holds(rows)
    return holds


def learn_rules(rows: pd.DataFrame, *, precision: float = 0.9, least: int = 3) -> list[Rule]:
    """Rules for low-quality texts from rows with the columns ``SHARES`` and ``label`` (1: good).

    Every third row is kept for pruning. A rule is accepted when at least
    ``precision`` of the rows it covers, and ``least`` of them, are low-quality;
    the first rule that fails this ends the list.
    """
    rows = rows.reset_index(drop=True)
    cuts = {s: np.unique(np.quantile(rows[s], np.linspace(0, 1, 129))) for s in SHARES} if len(rows) else {}
    rules: list[Rule] = []
    while len(rows):
        pruning = np.arange(len(rows)) % 3 == 2
        grow, prune = rows[~pruning], rows[pruning]
        rule: Rule = []
        held = grow
        while (low := held["label"].to_numpy() < 0.5).any() and not low.all():
            condition = _best_condition(held, low, cuts)
            if condition is None:
                break
            rule.append(condition)
            held = held[condition.holds(held)]

        def worth(candidate: Rule, prune: pd.DataFrame = prune) -> float:
            low = prune["label"].to_numpy()[_covered(candidate, prune)] < 0.5
            return (2 * low.sum() - len(low)) / max(len(low), 1)

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=[])
        covered = _covered(rule, rows)
        low = rows["label"].to_numpy()[covered] < 0.5
        if not rule or low.sum() < least or low.mean() < precision:
            break
        rules.append(rule)
        rows = rows[~covered].reset_index(drop=True)
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that holds for a row with the columns ``COUNTS``; null if none does."""
    chain = F
    for number, rule in enumerate(rules, 1):
        chain = chain.when(F.expr(" AND ".join(c.sql() for c in rule)), F.lit(number))
    return F.lit(None).cast("int") if chain is F else chain


def fit_quality_rules(documents: DataFrame, labels: DataFrame, *, target: str = "quality",
                      limit: int = 10_000) -> list[Rule]:
    """Learn the list from at most ``limit`` labelled documents; without low-quality ones it is empty."""
    shares = text_statistics(labelled_sample(documents, labels, target, limit)).select(
        "label", "doc_id", *(F.expr(e).cast("double").alias(name) for name, e in SHARES.items()))
    rows = shares.toPandas()
    return learn_rules(rows.sort_values("doc_id", key=lambda ids: pd.util.hash_array(ids.to_numpy())))


def apply_quality_rules(documents: DataFrame, rules: list[Rule], *, text: str = "text", least_words: int = 50,
                        most_repeated: float = 0.5) -> DataFrame:
    """Judge every document by fixed limits and the learned rules.

    New columns: ``COUNTS``; ``base_failed`` (fewer than ``least_words`` words, or
    more than ``most_repeated`` of them in repeated three-word windows); ``rule``
    (number of the first learned rule that holds, else null); ``kept`` (neither).
    Columns of these names are replaced. A null or empty text has no words and fails.
    """
    measured = text_statistics(documents, text)
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(most_repeated))
    return (measured.withColumn("base_failed", failed).withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
