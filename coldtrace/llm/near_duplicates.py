"""Near-duplicate groups from SimHash fingerprints, found through an index on their bytes.

Two 64-bit fingerprints that differ in at most two bits agree in at
least six of their eight bytes, position by position. The index
lists every fingerprint under each choice of that many positions and the bytes
it has there, so that sharing one posting is the same as reaching the guaranteed
count of matching bytes. What is left to verify is the distance in the bytes
outside the posting.

Copies share one fingerprint and are indexed once. Within a posting, members are
not compared pair by pair: each lists the values next to it, and those
that meet in one value are linked through it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.components import smallest_reachable
from coldtrace.llm.text import free_name, quoted, small_batches, spaced_words, text_bytes
from coldtrace.session import checkpoint_root

SEED = 42
MAX_BITS = 2


def shingle_hashes(text: bytes, size: int) -> list[bytes]:
    """XXH64 of every run of ``size`` words, joined by blanks; of all words where there are fewer."""
    words = spaced_words(text)
    if not words:
        return []
    joined = b" ".join(words)
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    size = min(size, len(words))
    digest = xxhash.xxh64_digest
    return [digest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[size:], strict=False)]


def fingerprint(text: bytes, size: int) -> int:
    """Bits that are set in more than half of the hashes, as a signed 64-bit number; 0 without words."""
    hashes = shingle_hashes(text, size)
    if not hashes:
        return 0
    octets = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(octets), 1 << 16):  # 4 MB of bits at a time, however long the text
        ones += np.unpackbits(octets[part:part + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def with_fingerprints(documents: DataFrame, *, text: str = "text", shingle: int = 3, name: str = "simhash") -> DataFrame:
    """Add the SimHash of each whole text as a long; null and empty texts have 0."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in text_bytes(texts)], pa.int64())

    return small_batches(documents).withColumn(name, hashed(F.col(quoted(text))))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints (column ``simhash``), enough to connect all within ``MAX_BITS``.

    Returns ``a`` and ``b``: two fingerprints are linked directly or through a third
    only where a chain of steps of at most ``MAX_BITS`` bits leads from one to the other.
    """
    postings = [sum(255 << 8 * p for p in places) for places in combinations(range(8), 8 - MAX_BITS)]
    listed = fingerprints.select("simhash", F.posexplode(F.array(*(
        F.col("simhash").bitwiseAND(F.lit(_signed(mask))) for mask in postings))).alias("posting", "shared"))
    # A posting leaves two bytes open: it has at most 65,536 members, 512 KB, whatever the input.
    groups = listed.groupBy("posting", "shared").agg(F.collect_list("simhash").alias("members")).where("size(members) > 1")
    members = groups.select("posting", F.explode("members").alias("simhash"))
    # Members two bits apart have a value in common that is one bit from each, within the open bytes.
    flips = F.array(*(F.array(*(F.lit(_signed(1 << bit)) for bit in range(64) if not mask >> bit & 1)) for mask in postings))
    beside = F.transform(flips[F.col("posting")], lambda bit: F.col("simhash").bitwiseXOR(bit))
    meeting = members.select("simhash", F.explode(F.concat(F.array("simhash"), beside)).alias("value")).distinct()
    # At most 65 fingerprints lie within one bit of a value.
    met = meeting.groupBy("value").agg(F.collect_list("simhash").alias("near")).where("size(near) > 1")
    return met.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b").distinct()


def near_duplicate_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` (16 hexadecimal digits), ``component_id`` and ``component`` to every document.

    ``component_id`` is the smallest id among all documents reachable over links of
    at most two differing bits, the document itself included. Texts without words
    share the fingerprint zero and are linked like any others. Documents without an
    id belong to groups but never name one: a group of such only has a null ``component_id``.
    ``component`` is one fingerprint of the group, as a long, and names every group.
    Repeated rows all stay, in one group. Columns of these three names are replaced.
    """
    key = free_name(documents.columns, "simhash")
    checkpoint_root(documents.sparkSession)
    hashed = with_fingerprints(documents, text=text, shingle=shingle, name=key)
    first = hashed.groupBy(F.col(key).alias("simhash")).agg(F.min(quoted(doc_id)).alias("first_id")).checkpoint()
    reached = smallest_reachable(fingerprint_links(first.select("simhash")))
    linked = first.join(reached, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = free_name([*documents.columns, key], "named")
    names = linked.join(smallest, "component").select(F.col("simhash").alias(named), "component_id", "component")
    rest = [c for c in hashed.columns if c.lower() not in ("fingerprint", "component_id", "component")]
    return (hashed.select(*map(quoted, rest)).join(names, F.col(quoted(key)) == F.col(quoted(named)), "left")
            .withColumn("fingerprint", F.lower(F.lpad(F.hex(F.col(quoted(key))), 16, "0")))
            .drop(key, named))
