import random
import re

from coldtrace.llm.decontamination import find_benchmark_text, prepare, search
from coldtrace.llm.licenses import PHRASES, find_licenses
from tests.llm.rows import DOCUMENTS, documents, odd_documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def hits(text, items, window):
    """Every window compared at every place."""
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(name)
    return hit, sorted(found)


def random_text(draw, size):
    return "".join(draw.choice(("a", "b", "B", "é", "c1")) + draw.choice((" ", ", ", "-", "\n")) for _ in range(size))


def test_benchmark_windows_equal_a_comparison_of_all_places(spark):
    draw = random.Random(3)
    texts = [random_text(draw, draw.randint(0, 60)) for _ in range(150)]
    items = [(str(i), random_text(draw, draw.choice((0, 1, 2, 5, 12)))) for i in range(12)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 20, 60):  # one pass, several passes
        rows = find_benchmark_text(documents(spark, texts), benchmark, window=5, block_bytes=block_bytes).collect()
        assert len(rows) == len(texts)
        for row in rows:
            hit, found = hits(row.text, items, 5)
            assert {w for s in row.spans for w in range(s["first"], s["last"] + 1)} == hit
            assert list(row["items"]) == found and row.n_words == len(words_of(row.text))


def test_benchmark_search_takes_odd_rows(spark):
    benchmark = spark.createDataFrame([(1, "ONE"), (1, "here"), (None, "words run"), (3, None), (4, "")], "item_id long, text string")
    rows = find_benchmark_text(odd_documents(spark), benchmark).collect()
    assert sorted((r.doc_id or 0, list(r["items"])) for r in rows) == [
        (0, ["1"]), (1, []), (2, []), (3, []), (4, ["1"]), (4, ["1"]), (5, [""]), (6, [])]
    empty = find_benchmark_text(spark.createDataFrame([], DOCUMENTS), benchmark.limit(0))
    assert empty.count() == 0


def test_licence_phrases_equal_a_comparison_of_all_places(spark):
    draw = random.Random(5)
    parts = "GNU gnu General Public License license, Apache CC BY by-NC MIT mit the é 3".split()
    texts = [" ".join(draw.choices(parts, k=draw.randint(0, 80))) for _ in range(200)]
    for row in find_licenses(documents(spark, texts)).collect():
        words = words_of(row.text)
        expected = sorted((n.label, i) for n in PHRASES for i in range(len(words)) if words[i:i + len(n.words.split())] == n.words.split())
        assert sorted((m["label"], m["first"]) for m in row.phrases) == expected
        assert row.n_words == len(words) and all(m["share"] == 1 for m in row.phrases)


def test_a_quoted_notice_names_its_licence(spark):
    notice = ("Copyright us. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
              " associated documentation files, to deal in it.")
    quoted, changed, plain = find_licenses(documents(spark, [notice, notice.replace("free of", "without"), "free of charge"])).orderBy("doc_id").collect()
    assert [(m["label"], m["first"], m["share"]) for m in quoted.notices] == [("mit", 2, 1.0)]
    assert not changed.notices and not plain.notices and not quoted.phrases


def test_licence_search_takes_odd_rows(spark):
    found = find_licenses(odd_documents(spark))
    assert sorted((r.doc_id or 0, r.n_words) for r in found.collect()) == [(0, 3), (1, 0), (2, 0), (3, 0), (4, 1), (4, 1), (5, 80_000), (6, 4)]
    assert find_licenses(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_repetitive_items_are_found_like_by_comparing_every_place():
    # Made-up texts of two words, so that items share and repeat their windows.
    draw = random.Random(1)
    text = lambda most: [draw.choice([b"a", b"b"]) for _ in range(draw.randrange(most))]
    for _ in range(1000):
        items, words, window = [text(12) for _ in range(draw.randrange(1, 6))], text(30), draw.randrange(1, 6)
        places, found = set(), set()
        for number, item in enumerate(items):
            length = min(window, len(item))
            wanted = {tuple(item[i:i + length]) for i in range(len(item) - length + 1)} if length else set()
            here = {(i, i + length - 1) for i in range(len(words) - length + 1) if tuple(words[i:i + length]) in wanted}
            places |= here
            found |= {number} if here else set()
        got, numbers = search(words, items, prepare(items, window))
        assert sorted(got) == sorted(places) and numbers == found


def test_equal_windows_are_stored_once():
    (_, _, _, buckets, further), = prepare([[b"x"] * 3000, [b"x"] * 20], 10)
    assert buckets == {(b"x", b"x"): {b"x": [(0, 0)]}} and further == {(0, 0): {1}}
