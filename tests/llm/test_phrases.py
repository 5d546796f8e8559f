import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from coldtrace.llm import phrases
from coldtrace.llm.phrases import mine_phrases
from tests.llm.rows import odd_documents

SCHEMA = "doc_id long, lang string, text string"


def counted(rows):
    """Every run of one to three words within a piece, by language."""
    found = defaultdict(Counter)
    for _, lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return found


def expected(rows, top, least):
    result = []
    for lang, f in counted(rows).items():
        long_enough = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in long_enough.items():
            if any(len(q) > len(p) and b * 100 >= a * 50 and p in (q[:2], q[1:]) for q, b in long_enough.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        result += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize(("top", "least"), [(3, 2), (12, 4), (5_000, 2)])
def test_phrases_equal_a_count_of_all_runs(spark, top, least):
    draw = random.Random(top)
    parts = ["new york city", "of the", "ice Cream", "ice cream van", "a", "b", "É", "\x1f", "the", "x\ty"]
    text = lambda: "".join(draw.choice(parts) + draw.choice("   \t.,\n") for _ in range(draw.randint(0, 120)))
    rows = [(i, draw.choice(("en", "en", "de", None)), text()) for i in range(80)]
    rows += rows[:5]
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA), top=top, least=least)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, top, least)


def test_a_low_bar_is_reached_when_the_best_pairs_belong_to_triples(spark):
    # Twenty triples that always stand together outrank all else as pairs and cover them.
    rows = [(i, "en", f"p{i % 20} q{i % 20} r{i % 20}. x y. x z. w y. x{i % 7} y") for i in range(200)]
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA), top=25, least=2)
    assert sorted(map(tuple, found.collect())) == expected(rows, 25, 2)


def test_odd_rows_and_empty_tables_are_mined(spark):
    odd = odd_documents(spark)
    rows = [(r.phrase, r.lang) for r in mine_phrases(odd, lang="score", least=2).collect()]
    assert rows and all(lang == "was here" for _, lang in rows)
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tasks_pass_phrases_on_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(phrases, "BATCH_ROWS", 3)
    words = phrases.Words()
    codes = np.array([words.of("en")[w] for w in phrases.words_and_breaks(b"a b c d a b. e f g h a b")], np.int32)
    every = np.full(1 << phrases.MARK_BITS - 3, 255, np.uint8)
    batches = list(phrases._counted(words, codes, 2, [every]))
    assert [b.num_rows for b in batches] == [3, 3, 2]
    counts = {r["phrase"]: r["n"] for b in batches for r in b.to_pylist()}
    assert counts == {"a b": 3, "b c": 1, "c d": 1, "d a": 1, "e f": 1, "f g": 1, "g h": 1, "h a": 1}
