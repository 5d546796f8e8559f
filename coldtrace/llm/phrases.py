"""The strongest word combinations of each language, by best-first growth of frequent pairs.

A phrase of two or three words is scored by how much more often its parts stand
together than apart. Pairs are counted first. The counts of a pair bound the score of
every triple that holds it, so triples are only counted where that bound reaches the
score of pairs at a certain rank. The rank is lowered until each language has enough
phrases above it; all scores up there are then final, ties included.

Tasks count words as numbers and learn what to count from bitmaps of fixed size. A
wrong bit in a bitmap costs time and changes no count.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.llm.text import quoted, small_batches, text_bytes
from coldtrace.session import new_run_dir

BREAK = b"\xff"  # stands between pieces of text; UTF-8 never has this byte
SCALE = 1_000_000  # the score of words that never stand apart
MARK_BITS = 25  # a bitmap has two to this power of bits, 4 MB
BUCKET_BITS = 15  # of which Spark puts so many in one value
FLUSH_TOKENS = 1_000_000
HELD_WORDS = 500_000
BATCH_ROWS = 50_000

# A-Z in lower case, a line feed where a piece of text ends, a blank for a tab.
_PIECES = bytes(c + 32 if 65 <= c <= 90 else 10 if chr(c) in ".,;:!?\n\v\f\r" else 32 if c == 9 else c for c in range(256))


def words_and_breaks(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, with ``BREAK`` wherever a piece ends."""
    return text.translate(_PIECES).replace(b"\n", b" " + BREAK + b" ").split()


class _Numbers(dict):
    """Numbers of one language's words, given out when a word is first seen."""

    def __init__(self, words: Words, lang: str):
        super().__init__({BREAK: 0})
        self.words, self.lang, self.seed = words, lang, _turned(np.array([xxhash.xxh64_intdigest(lang, 42)], np.uint64))[0].item()

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words.texts)
        digest = xxhash.xxh64_intdigest(word, 42)
        self.words.texts.append(word)
        self.words.langs.append(self.lang)
        self.words.hashes.append(digest)
        self.words.firsts.append(self.seed ^ digest)
        return number


class Words:
    """Words of all languages in one numbering, with their hashes; 0 is a break."""

    def __init__(self):
        self.texts, self.langs, self.by_lang = [BREAK], [""], {}
        self.hashes, self.firsts = array("Q", [0]), array("Q", [0])  # of the word, and of language and word

    def of(self, lang: str) -> _Numbers:
        if lang not in self.by_lang:
            self.by_lang[lang] = _Numbers(self, lang)
        return self.by_lang[lang]


def _turned(hashes: np.ndarray) -> np.ndarray:
    return hashes << np.uint64(21) | hashes >> np.uint64(43)


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64((1 << MARK_BITS) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _hash(lang: Column, *words: Column) -> Column:
    """The hash that tasks work out for a language and one or two words."""
    result = F.xxhash64(lang)
    for word in words:
        result = F.shiftleft(result, 21).bitwiseOR(F.shiftrightunsigned(result, 43)).bitwiseXOR(F.xxhash64(word))
    return result


def bitmaps(rows: DataFrame, hashed: Column, *flags: Column) -> list[np.ndarray]:
    """For each flag, a bitmap of the hashes of all rows that have it."""
    place = hashed.bitwiseAND(F.lit((1 << MARK_BITS) - 1))
    marks = rows.select(F.shiftright(place, BUCKET_BITS).alias("bucket"), place.bitwiseAND(F.lit((1 << BUCKET_BITS) - 1)).alias("bit"),
                        *(f.alias(f"flag{i}") for i, f in enumerate(flags)))
    found = marks.groupBy("bucket").agg(*(F.bitmap_construct_agg(F.when(F.col(f"flag{i}"), F.col("bit"))).alias(f"map{i}") for i in range(len(flags))))
    size = 1 << BUCKET_BITS - 3
    maps = np.zeros((len(flags), 1 << MARK_BITS - BUCKET_BITS, size), np.uint8)
    for row in found.toLocalIterator():  # at most 1,024 rows of 4 KB for each flag
        for i in range(len(flags)):
            maps[i, row[0]] = np.frombuffer(row[i + 1], np.uint8)
    return list(maps.reshape(len(flags), -1))


def _places(words: Words, codes: np.ndarray, size: int, marks: list[np.ndarray]) -> np.ndarray:
    """Where phrases of ``size`` words start that are worth counting."""
    held = codes > 0
    if size > 1:
        if size == 2:
            held &= _marked(marks[0], np.frombuffer(words.firsts, np.uint64))[codes]
        both = held[:-1] & held[1:]
        if size == 2:
            return np.flatnonzero(both)
        at = np.flatnonzero(both[:-1] & both[1:])
        hashes, firsts = np.frombuffer(words.hashes, np.uint64), np.frombuffer(words.firsts, np.uint64)
        front = _turned(firsts[codes[at]]) ^ hashes[codes[at + 1]]
        back = _turned(firsts[codes[at + 1]]) ^ hashes[codes[at + 2]]
        frequent, opens, closes, strong = marks
        scored = _marked(opens, front) & _marked(closes, back)
        covering = _marked(strong, front) & _marked(frequent, back) | _marked(frequent, front) & _marked(strong, back)
        return at[scored | covering]
    return np.flatnonzero(held)


def _distinct(codes: np.ndarray, at: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct phrases that start at some places, as one column of numbers for each word, and how often each is there."""
    if size == 1:
        n = np.bincount(codes[at])
        return [np.flatnonzero(n)], n[n > 0]
    low = np.int64((1 << 32) - 1)
    keys = codes[at].astype(np.int64) << 32 | codes[at + 1]
    if size == 2:
        pairs, n = np.unique(keys, return_counts=True)
        return [pairs >> 32, pairs & low], n
    pairs, number = np.unique(keys, return_inverse=True)
    triples, n = np.unique(number.astype(np.int64) << 32 | codes[at + 2], return_counts=True)
    pairs = pairs[triples >> 32]
    return [pairs >> 32, pairs & low, triples & low], n


def _counted(words: Words, codes: np.ndarray, size: int, marks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The phrases of ``size`` words among some texts, spelled out a few at a time."""
    columns, n = _distinct(codes, _places(words, codes, size, marks), size)
    texts, langs = pa.array(words.texts, pa.binary()), pa.array(words.langs, pa.string())
    for start in range(0, len(n), BATCH_ROWS):
        rows = slice(start, start + BATCH_ROWS)
        parts = [texts.take(pa.array(column[rows])) for column in columns]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())) if size > 1 else parts[0]
        yield pa.RecordBatch.from_arrays([langs.take(pa.array(columns[0][rows])), phrases.cast(pa.string()), pa.array(n[rows], pa.int64())], ["lang", "phrase", "n"])


def count_phrases(texts: DataFrame, size: int, marks: list[np.ndarray] | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: all runs of ``size`` words within pieces, overlapping ones included.

    ``texts`` has the language and the text. The bitmaps ``marks`` narrow what is counted:
    for pairs, words; for triples, pairs that are frequent, that can open or close a strong
    triple, and that are strong themselves. Tasks add up before the shuffle.
    """
    shared = texts.sparkSession.sparkContext.broadcast(marks or [])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size_held = Words(), [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
                codes = list(map(words.of(lang).__getitem__, words_and_breaks(text)))
                held += [np.array(codes, np.int32), np.zeros(1, np.int32)]
                size_held += len(codes)
                if size_held >= FLUSH_TOKENS:
                    yield from _counted(words, np.concatenate(held), size, shared.value)
                    held, size_held = [], 0
                    words = Words() if len(words.texts) > HELD_WORDS else words
        if held:
            yield from _counted(words, np.concatenate(held), size, shared.value)

    return texts.mapInArrow(add_up, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def score(a: str, first: str, rest: str) -> Column:
    """``a`` squared over the product of its parts' counts, in millionths, rounded down; exact for counts below 10**15."""
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    product = (exact(a) * exact(a) * F.lit(SCALE).cast("decimal(7,0)")).alias("x")
    return F.call_function("div", product, exact(first) * exact(rest))


def _share(part: str, whole: str) -> Column:
    """How often ``whole`` occurs as part of the phrase counted in ``part``, in millionths, rounded up."""
    return F.ceil(F.col(part) / F.col(whole) * SCALE + 1)


def _first_rows(phrases: DataFrame, count: int) -> DataFrame:
    """The best ``count`` phrases of each language with their ``rank``; tasks drop all others before the shuffle."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_phrases(documents: DataFrame, *, text: str = "text", lang: str = "lang", top: int = 2_000, least: int = 10) -> DataFrame:
    """The ``top`` phrases of two or three words in each language, counted over all whole texts.

    Returns ``lang`` (null: ``und``), ``rank`` from 1, ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of its two parts, the language's word count ``n``, and ``score``. The parts
    are those of the cut that scores lowest, the first such cut if several do. Phrases seen
    fewer than ``least`` times do not count, nor do pairs at least half of whose occurrences lie
    in one and the same triple. Equal scores are ordered by count, then by phrase.

    Null and empty texts have no words; repeated rows count each time. Counts are written
    to the session's shared folder.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "phrases")
    texts = small_batches(documents).select(F.coalesce(F.col(quoted(lang)).cast("string"), F.lit("und")).alias("lang"), F.col(quoted(text)).alias("text"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}.parquet")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}.parquet")

    words = stored(count_phrases(texts, 1), "words")
    known = words.where(F.col("n") >= least)
    pairs = count_phrases(texts, 2, bitmaps(known, _hash(F.col("lang"), F.col("phrase")), F.lit(True))).where(F.col("n") >= least)
    part = F.split("phrase", " ")
    pairs = pairs.select("lang", "phrase", F.col("n").alias("a"), part[0].alias("first"), part[1].alias("last"))
    pairs = pairs.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    pairs = pairs.join(known.select("lang", F.col("phrase").alias("last"), F.col("n").alias("r")), ["lang", "last"])
    pairs = stored(pairs.withColumn("score", score("a", "l", "r")), "pairs")

    reach = 2 * top
    while True:
        best = _first_rows(pairs, reach)
        bars = best.groupBy("lang").agg(F.when(F.count("*") == reach, F.min("score")).otherwise(0).alias("bar"))
        bars = stored(bars, f"bars-{reach}")
        phrases = stored(_phrases_from(pairs, bars, texts, least), f"phrases-{reach}")
        final = phrases.groupBy("lang").count()
        if bars.where("bar > 0").join(final, "lang", "left").where(F.coalesce("count", F.lit(0)) < top).isEmpty():
            break
        reach *= 8
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return _first_rows(phrases, top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _phrases_from(pairs: DataFrame, bars: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """All phrases that count and score at least their language's ``bar``."""
    barred = pairs.join(bars, "lang")
    strong = F.col("score") >= F.col("bar")
    # A triple scores at most the share of its first word's places, and of its last word's, that one of its pairs takes.
    marks = bitmaps(barred, _hash(F.col("lang"), F.col("first"), F.col("last")), F.lit(True),
                    _share("a", "l") >= F.col("bar"), _share("a", "r") >= F.col("bar"), strong)
    part = F.split("phrase", " ")
    triples = count_phrases(texts, 3, marks).where(F.col("n") >= least).select(
        "lang", "phrase", F.col("n").alias("a"), F.concat_ws(" ", part[0], part[1]).alias("front"), F.concat_ws(" ", part[1], part[2]).alias("back"))
    triples = triples.checkpoint()
    cut = lambda name, alone, together: pairs.select("lang", F.col("phrase").alias(name), F.col(alone[0]).alias(alone[1]), F.col("a").alias(together))
    scored = triples.join(cut("front", ("l", "l1"), "l2"), ["lang", "front"]).join(cut("back", ("r", "r2"), "r1"), ["lang", "back"])
    scored = scored.withColumn("s1", score("a", "l1", "r1")).withColumn("s2", score("a", "l2", "r2"))
    early = F.col("s1") <= F.col("s2")
    choose = lambda one, two: F.when(early, F.col(one)).otherwise(F.col(two))
    long = scored.select("lang", "phrase", "a", choose("l1", "l2").alias("l"), choose("r1", "r2").alias("r"), choose("s1", "s2").alias("score"))
    covered = triples.select("lang", F.explode(F.array("front", "back")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    short = barred.where(strong).join(covered, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (F.col("within") * 2 < F.col("a"))).select("lang", "phrase", "a", "l", "r", "score")
    return short.union(long.join(bars, "lang").where(strong).select(short.columns))
