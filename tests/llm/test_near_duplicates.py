import random

import xxhash

import corpus_pipeline
from coldtrace.llm import near_duplicates
from coldtrace.llm.components import smallest_reachable
from coldtrace.llm.near_duplicates import fingerprint, fingerprint_links, near_duplicate_groups
from tests.llm.rows import DOCUMENTS, documents, odd_documents, prose


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def components(nodes, linked):
    """Smallest node reachable from each, by comparing every pair."""
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and name[b] < name[a]:
                    name[a], changed = name[b], True
    return name


def test_fingerprint_bits_are_set_in_over_half_of_the_hashes():
    words = "a b c d a b c é".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(6)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert fingerprint("A b\tc d a\n b c é".encode(), 3) == signed(expected)
    assert fingerprint(b"Two words", 3) == signed(xxhash.xxh64_intdigest("two words", 42))
    assert fingerprint(b" \n", 3) == 0


def test_links_connect_what_differs_in_two_bits_or_fewer(spark):
    draw = random.Random(1)
    values = {0, 1 << 63}
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(12):  # chains of small steps, and some of three bits
            values.add(value)
            for bit in draw.sample(range(64), draw.choice((1, 2, 2, 3))):
                value ^= 1 << bit
    links = fingerprint_links(spark.createDataFrame([(signed(v),) for v in values], "simhash long"))
    assert all(bin((r.a ^ r.b) % (1 << 64)).count("1") <= 2 for r in links.collect())
    found = {r.node: r.component for r in smallest_reachable(links).collect()}
    nodes = [signed(v) for v in values]
    expected = components(nodes, lambda a, b: bin((a ^ b) % (1 << 64)).count("1") <= 2)
    assert {n: found.get(n, n) for n in nodes} == expected


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(300, 300)]
    found = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}


def test_copies_share_the_smallest_id(spark):
    texts = [prose(1), prose(2), prose(1).upper(), "", None, prose(1), " "]
    rows = near_duplicate_groups(documents(spark, texts, first=10)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [10, 11, 10, 13, 13, 10, 13]
    assert rows[3].fingerprint == "0" * 16 and all(len(r.fingerprint) == 16 for r in rows)


def test_one_document_of_each_group_stays_without_ids(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "fingerprint", lambda text, size: int(text))
    rows = [(None, "0"), (None, "1"), (None, "3"), (5, "4080"), (5, "4081"), (None, "4083")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 5]


def test_near_duplicates_take_odd_rows(spark):
    rows = near_duplicate_groups(odd_documents(spark)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows if r.doc_id in (1, 2, 3, 4)) == [(1, 1), (2, 1), (3, 1), (4, 4), (4, 4)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None] and len(rows) == 8
    assert near_duplicate_groups(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_columns_may_be_named_like_those_used_inside(spark):
    rows = spark.createDataFrame([(1, "one two three", "a", 5), (2, "one two three", "b", 6)], "doc_id long, text string, named string, simhash long")
    found = near_duplicate_groups(rows).orderBy("doc_id").collect()
    assert [(r.component_id, r["named"], r.simhash) for r in found] == [(1, "a", 5), (1, "b", 6)]
