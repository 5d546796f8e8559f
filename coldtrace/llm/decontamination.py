"""Finding benchmark passages in documents with a Wu-Manber search over words.

Every benchmark item is cut into windows of consecutive words; all windows are
searched at once. A table of word pairs says how far the search may jump from a
place (most pairs occur in no window, so most places are skipped), the pair that
ends a window selects the windows to try, and only a direct comparison of the
words counts as an occurrence.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.text import free_name, plain_words, quoted, small_batches, text_bytes, with_fields
from coldtrace.session import checkpoint_root

# Benchmark text searched for in one pass over the documents; a larger benchmark takes more passes,
# so a worker's tables stay within about 200 MB.
BLOCK_BYTES = 4 << 20

FOUND = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"


# Windows of one length, prepared for search; plain tuples, which workers can read without this package:
# length; words in a block; block -> words to jump;
# last block of a window -> first word of the window -> (number of the item, place of the first word in it);
# such a place -> numbers of further items with the same window. Equal windows are stored once.
Patterns = tuple[int, int, dict[tuple, int], dict[tuple, dict[bytes, list[tuple[int, int]]]], dict[tuple[int, int], set[int]]]


def prepare(items: list[list[bytes]], window: int) -> list[Patterns]:
    """Shift and bucket tables, one set for each length of window that occurs."""
    by_length = defaultdict(list)
    for number, words in enumerate(items):
        if words:
            by_length[min(window, len(words))].append(number)
    prepared = []
    for length, numbers in sorted(by_length.items()):
        block = min(2, length)
        shifts: dict = {}
        buckets: dict = defaultdict(lambda: defaultdict(list))
        known: dict = {}
        further: dict = defaultdict(set)
        for number in numbers:
            words = items[number]
            for start in range(len(words) - length + 1):
                for end in range(block, length + 1):
                    key = tuple(words[start + end - block:start + end])
                    shifts[key] = min(shifts.get(key, length), length - end)
                place = known.setdefault(tuple(words[start:start + length]), (number, start))
                if place == (number, start):
                    buckets[tuple(words[start + length - block:start + length])][words[start]].append(place)
                elif place[0] != number:
                    further[place].add(number)
        prepared.append((length, block, shifts, {k: dict(v) for k, v in buckets.items()}, dict(further)))
    return prepared


def search(words: list[bytes], items: list[list[bytes]], prepared: list[Patterns]) -> tuple[list, set[int]]:
    """Places (first and last word) where any window occurs, and the numbers of the items that have one."""
    places, found = [], set()
    for length, block, shifts, buckets, further in prepared:
        longest_jump = length - block + 1
        at = length - 1
        while at < len(words):
            key = (words[at - 1], words[at]) if block == 2 else (words[at],)
            jump = shifts.get(key, longest_jump)
            if jump:
                at += jump
                continue
            start = at - length + 1
            here = words[start:at + 1]
            for number, first in buckets[key].get(here[0], ()):
                if items[number][first:first + length] == here:
                    found.add(number)
                    found.update(further.get((number, first), ()))
                    places.append((start, at))
                    break
            at += 1
    return places, found


def merged(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or adjoining places as single spans, in order."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted(places):
        if spans and first <= spans[-1][1] + 1:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last))
        else:
            spans.append((first, last))
    return spans


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, *, text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", window: int = 10,
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to each document what it shares with a benchmark.

    New columns: ``n_words``; ``spans``, the parts of the document (first and last
    word, from 0) that lie in an occurrence of ``window`` consecutive words of an
    item; ``items``, the sorted ids of those items. An item with fewer words is one
    shorter window. Columns of these names in ``documents`` are replaced.

    A null or empty text has no words and no spans; a benchmark row without words
    finds nothing; an item without an id is reported under the empty id; items that
    share an id count as one. Repeated documents each get their own result.
    """
    spark = small_batches(documents).sparkSession
    benchmark = benchmark.select(
        F.coalesce(F.col(quoted(item_id)).cast("string"), F.lit("")).alias("id"),
        F.col(quoted(item_text)).alias("text")).where("text is not null").distinct()
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    held = free_name(documents.columns, "found")
    found = documents.withColumn(held, F.lit(None).cast(f"struct<{FOUND.replace(' long', ':long').replace(' array', ':array')}>"))
    for number in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).collect()
        ids = [r.id for r in rows]
        items = [plain_words(r.text.encode()) for r in rows]
        shared = spark.sparkContext.broadcast((ids, items, prepare(items, window)))
        found = found.withColumn(held, _searcher(shared)(F.col(quoted(text)), F.col(held)))
        if number + 1 < blocks:
            checkpoint_root(spark)
            found = found.checkpoint()
    names = ("n_words", "spans", "items")
    return with_fields(found, F.col(held), names).drop(held)


def _searcher(shared):
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        ids, items, prepared = shared.value
        n_words, spans, names = [], [], []
        for content, earlier in zip(text_bytes(texts), before.to_pylist(), strict=True):
            words = plain_words(content)
            places, numbers = search(words, items, prepared)
            named = {ids[n] for n in numbers}
            if earlier:
                places += [(s["first"], s["last"]) for s in earlier["spans"]]
                named.update(earlier["items"])
            n_words.append(len(words))
            spans.append([{"first": a, "last": b} for a, b in merged(places)])
            names.append(sorted(named))
        span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(names, pa.list_(pa.string()))],
            ["n_words", "spans", "items"])

    return find
