import random
import re

import numpy as np

from coldtrace.llm import personal_data
from coldtrace.llm.personal_data import KINDS, best_tags, first_network, fit_personal_data, pattern_spans, personal_spans, slopes, tag_personal_data
from tests.llm.rows import DOCUMENTS, documents, odd_documents, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def right(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_patterns_equal_plain_expressions():
    draw = random.Random(1)
    for _ in range(4_000):
        text = "".join(draw.choice(("a", "B", "@", "@", ".", "-", "+", "_", " ", "(", "1", "25", "255.1", "9.9.9", "4111 1111", "é", "\n")) for _ in range(draw.randint(0, 30)))
        expected = sorted((m.start(), i, m.end()) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if right(kind, m[0]))
        assert [(s.start, s.kind, s.end) for s in pattern_spans(text)] == expected, text


def test_long_runs_take_no_quadratic_time():
    for run in ("a" * 300_000 + " x@y.z", "1" * 300_000, "+1" + " " * 300_000, "a@" * 100_000, "1." * 100_000):
        pattern_spans(run)


def test_gradients_equal_differences(monkeypatch):
    chance = np.random.default_rng(7)
    network = first_network(chance)
    codes, tags = chance.integers(0, personal_data.SYMBOLS, (9, 4)), np.array([[0, 1, 0, 0], [0, 2, 1, 0], [1, 2, 1, 0], [2, 0, 2, 0], [2, 0, 0, 1], [0, 0, 0, 2], [1, 0, 0, 2], [0, 1, 0, 2], [0, 2, 0, 0]])
    _, slope = slopes(network, codes, tags)
    for array, gradient in zip(personal_data._arrays(network), personal_data._arrays(slope), strict=True):
        for at in {tuple(chance.integers(0, array.shape)) for _ in range(12)}:
            if array[at] < -100:
                continue
            value = array[at]
            ends = []
            for change in (1e-5, -1e-5):
                array[at] = value + change
                ends.append(slopes(network, codes, tags)[0])
            array[at] = value
            assert abs((ends[0] - ends[1]) / 2e-5 - gradient[at]) < 1e-4


def test_decoding_equals_a_search_of_all_tags():
    chance = np.random.default_rng(5)
    moves, scores = chance.normal(size=(3, 3)), chance.normal(size=(5, 20, 3))
    every = np.stack(np.meshgrid(*[range(3)] * 5, indexing="ij"), -1).reshape(-1, 5)
    steps = np.concatenate([np.zeros((len(every), 1), int), every], axis=1)
    totals = scores[np.arange(5), :, every].sum(axis=1) + moves[steps[:, :-1], steps[:, 1:]].sum(axis=1)[:, None]
    assert (best_tags(moves, scores.transpose(0, 2, 1)).T == every[totals.argmax(axis=0)]).all()


def test_the_network_finds_made_up_values_in_forms_without_a_pattern(spark):
    # All values are invented; numbers are from ranges kept free for fiction.
    train = [prose(i) for i in range(300)]
    network = fit_personal_data(documents(spark, train))
    values = ("(212) 555-0147", "305-555-0182", "ann.lee (at) example dot org", "078-05-1120")
    clean = [prose(1_000 + i, words=120) for i in range(60)]
    texts = [f"{t[:40 * i]} {values[i % 4]} {t[40 * i:]}" for i, t in enumerate(clean[:16])]
    found = [any(s.start < 40 * i + 1 + len(values[i % 4]) and s.end > 40 * i + 1 for s in spans) for i, spans in enumerate(personal_spans(network, texts))]
    assert sum(found) >= 13
    assert sum(map(len, personal_spans(network, clean))) <= 2
    codes = np.array([personal_data.symbols(t[:120]) for t in texts]).T
    assert (personal_data.window_tags(network, codes) == best_tags(network.moves, personal_data.tag_scores(network, codes))).all()
    # Neighbouring texts and the place of a text among them change nothing.
    assert personal_spans(network, texts) == [personal_spans(network, [t])[0] for t in texts]

    rows = tag_personal_data(odd_documents(spark).withColumnRenamed("n_words", "personal"), network).collect()
    assert len(rows) == 8 and all(not r.personal for r in rows if not (r.text or "").strip())
    assert tag_personal_data(spark.createDataFrame([], DOCUMENTS), network).count() == 0
    [row] = tag_personal_data(documents(spark, ["é mail a.b@example.com now"]), network).collect()
    assert [tuple(s) for s in row.personal] == [("email", 7, 22)] and KINDS[0] == "email"
