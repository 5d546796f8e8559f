import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from coldtrace.llm import language_model as lm
from coldtrace.llm.quality_network import fit_quality_network, padded, score_quality, strongest
from coldtrace.llm.quality_rules import SHARES, apply_quality_rules, fit_quality_rules, learn_rules, measure
from coldtrace.llm.toxicity import fit_toxicity, learn_stems, score_toxicity
from tests.llm.rows import DOCUMENTS, LABELS, documents, odd_documents, prose


def labels(spark, values, name):
    return spark.createDataFrame(list(enumerate(values)), LABELS).withColumnRenamed("label", name)


def accuracy(rows, truth, first):
    return np.mean([r.predicted == truth[r.doc_id] for r in rows if r.doc_id >= first])


def toxic_corpus():
    """Made-up texts; a third insults in English or with the invented stem "grobul"."""
    draw = random.Random(2)
    texts, truth = [], []
    for i in range(600):
        words = prose(i).split()
        truth.append(int(i % 3 == 0))
        for _ in range(4 * truth[-1]):
            words.insert(draw.randrange(len(words)), draw.choice(("idiot", "moron")) if i % 2 else "grobul" + draw.choice(("a", "en", "ix", "ot")))
        texts.append(" ".join(words))
    return texts, truth


def test_toxicity_of_texts_that_lent_no_labels(spark):
    texts, truth = toxic_corpus()
    docs = documents(spark, texts)
    model = fit_toxicity(docs, labels(spark, truth[:400], "toxic"))
    rows = score_toxicity(docs, model).collect()
    assert accuracy(rows, truth, 400) > 0.98 and all(0 <= r.score <= 1 for r in rows)
    odd = score_toxicity(odd_documents(spark), model)
    assert odd.count() == 8 and {r.predicted for r in odd.collect()} == {0} and dict(odd.dtypes)["score"] == "double"


def test_copies_of_a_long_toxic_text_do_not_displace_learned_insults(spark):
    texts, truth = toxic_corpus()
    draw = random.Random(8)
    copied = " ".join("x" + "".join(draw.choices("bcdfghjklm", k=8)) for _ in range(1_500))
    rows = [(i, t, float(y)) for i, (t, y) in enumerate(zip(texts + [copied] * 200, truth + [1] * 200, strict=True))]
    stems = learn_stems(spark.createDataFrame(rows, "doc_id long, text string, label double"))
    assert any(s.startswith(b"grob") for s in stems) and not any(s.startswith(b"x") for s in stems)


def test_models_without_labels_or_rows(spark):
    docs, none = documents(spark, ["a b", None]), labels(spark, [], "toxic").limit(0)
    assert [r.score for r in score_toxicity(docs, fit_toxicity(docs, none)).collect()] == [0.0, 0.0]
    assert fit_quality_rules(docs, none.withColumnRenamed("toxic", "quality")) == []
    network = fit_quality_network(docs, none.withColumnRenamed("toxic", "quality"))
    assert all(0 <= r.score <= 1 for r in score_quality(docs, network).collect())
    assert score_quality(spark.createDataFrame([], DOCUMENTS), network).count() == 0


def junk(i):
    return prose(i).replace(" ", "$$ ") if i % 2 else prose(i).upper().replace(" ", "!! ")


def test_quality_network_on_texts_that_lent_no_labels(spark):
    truth = [int(i % 4 > 0) for i in range(600)]
    docs = documents(spark, [prose(i) if good else prose(i) + junk(i // 4) for i, good in enumerate(truth)])
    network = fit_quality_network(docs, labels(spark, truth[:400], "quality"))
    assert accuracy(score_quality(docs, network).collect(), truth, 400) > 0.95
    assert score_quality(odd_documents(spark), network).count() == 8


def test_filters_see_the_whole_text(monkeypatch):
    from coldtrace.llm import quality_network

    network = quality_network.new_network()
    codes = padded(random.Random(1).randbytes(5_003))
    whole = strongest(network, codes)
    monkeypatch.setattr(quality_network, "PIECE", 64)
    pieces = strongest(network, codes)
    assert np.allclose(whole[0], pieces[0], atol=1e-5) and (whole[1] == pieces[1]).all()


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_text_statistics_equal_plain_counts():
    draw = random.Random(9)
    for _ in range(300):
        text = "".join(draw.choices("ab é中\x85 #|\n\t ", k=draw.randint(0, 80)))
        assert measure(text.encode())[:5] == plain_measures(text)


def test_rules_are_learned_and_pruned():
    draw = np.random.default_rng(0)
    rows = pd.DataFrame({s: draw.random(900) for s in SHARES})
    low = (rows["symbols per character"] > 0.8) | (rows["repeated words per word"] > 0.7) & (rows["words"] > 0.5)
    rules = learn_rules(rows.assign(label=(~low).astype(float)))
    caught = np.zeros(len(rows), bool)
    for rule in rules:
        caught |= np.logical_and.reduce([c.holds(rows) for c in rule])
    assert 1 < len(rules) < 8 and (caught == low).mean() > 0.97


def test_quality_rules_on_texts_that_lent_no_labels(spark):
    truth = [int(i % 4 > 0) for i in range(400)]
    docs = documents(spark, [prose(i) if good else junk(i // 4) for i, good in enumerate(truth)])
    rules = fit_quality_rules(docs, labels(spark, truth[:300], "quality"))
    assert all(r.kept == bool(truth[r.doc_id]) for r in apply_quality_rules(docs, rules).collect())
    odd = {(r.doc_id, r.base_failed, r.kept) for r in apply_quality_rules(odd_documents(spark), rules).collect()}
    assert odd == {(i, True, False) for i in (None, 1, 2, 3, 4, 5, 6)}


def test_forward_recursion_equals_the_sum_over_all_state_sequences(monkeypatch):
    draw = np.random.default_rng(4)
    states = lm.reestimated(lm.States(draw.random(lm.STATES), draw.random((lm.STATES, lm.STATES)), draw.random((lm.CLASSES, lm.STATES))))
    codes, lengths = np.array([5, 9, 5, 7, 1, 9]), np.array([1, 3, 2])
    found = lm.Batch(codes, lengths).forward(states)[0]
    for text, value in zip(([5], [9, 5, 7], [1, 9]), found, strict=True):
        total = sum(math.prod([states.first[path[0]], *(states.moves[a, b] for a, b in itertools.pairwise(path)),
                               *(states.classes[c, s] for c, s in zip(text, path, strict=True))])
                    for path in itertools.product(range(lm.STATES), repeat=len(text)))
        assert math.isclose(value, math.log(total), rel_tol=1e-4)


def test_each_pass_raises_the_likelihood():
    draw = np.random.default_rng(6)
    lengths = draw.integers(1, 40, 60)
    codes = np.concatenate([draw.integers(0, 20, n) + 20 * (i % 3) for i, n in enumerate(lengths)])
    batch = lm.Batch(codes, lengths)
    states = lm.first_guess(codes[:lengths[:10].sum()], lengths[:10], rounds=1)
    values = []
    for _ in range(6):
        values.append(batch.forward(states)[0].sum())
        states = lm.reestimated(batch.expected_counts(states))
    assert values == sorted(values) and values[-1] > values[0]


def test_first_guess_does_not_depend_on_the_order_of_rows(spark):
    texts = [prose(0)] * 50 + [prose(i) for i in range(1, 60)]
    chosen = [lm.spread_texts(documents(spark, order), 20) for order in (texts, texts[::-1])]
    assert chosen[0] == chosen[1] and len(set(chosen[0])) == 20


def test_sweeps_over_slices_fit_as_well_as_many_passes_over_all_texts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(lm, "STRETCH", 50)  # some texts are longer
    texts = [prose(i, 20 + i % 60, [f"{w}{i % 3}" for w in "ane bor cil dun eth fal".split()]) for i in range(300)]
    split = [[*t.lower().encode().split(), lm.END] for t in texts]
    common = {w: (i, 1) for i, w in enumerate(sorted({w for t in split for w in t}))}
    codes, lengths = lm.classes_of(split, {w: (c % lm.OWN, n) for w, (c, n) in common.items()})
    first = lm.first_guess(codes[:lengths[:20].sum()], lengths[:20], rounds=2)
    stored = lm.store_classes(documents(spark, texts).select("text"), {w: (c % lm.OWN, n) for w, (c, n) in common.items()}, f"{scratch_dir}/classes")
    swept = lm.fit_states(stored, first)
    batch, passed = lm.Batch(codes, lengths), first
    for _ in range(5):
        passed = lm.reestimated(batch.expected_counts(passed))
    likelihood = lambda states: batch.forward(states)[0].sum()
    assert likelihood(swept) > likelihood(passed) - 0.002 * abs(likelihood(passed)) and likelihood(swept) > likelihood(first)


def scores_by_hand(model, text):
    """log10 of the sum over states of a text's probability, token by token, in plain Python."""
    words = [*text.lower().encode().split(), lm.END]
    rest = {r.key: r.n for r in model.counts.collect()}
    weights, total = None, 0.0
    for word in words:
        code, n = model.common.get(word, (lm.ending_class(word), rest.get(lm._signed(lm.xxhash.xxh64_intdigest(word, 42)), 0)))
        within = (n + 1) / model.ending_sizes[code] if code >= lm.OWN else 1.0
        before = model.states.first if weights is None else [sum(weights[i] * model.states.moves[i][j] for i in range(lm.STATES)) for j in range(lm.STATES)]
        weights = [float(b) * float(model.states.classes[code][j]) for j, b in enumerate(before)]
        scale = sum(weights)
        weights = [w / scale for w in weights]
        total += math.log10(scale) + math.log10(within)
    return total


def test_word_scores_equal_plain_counts(spark, monkeypatch):
    texts = [prose(i, 60) for i in range(80)] + ["", None]
    docs = documents(spark, texts)
    for common in (lm.COMMON, 20):  # all counts in every task, and most of them in the table
        monkeypatch.setattr(lm, "COMMON", common)
        monkeypatch.setattr(lm, "OWN", min(common, lm.OWN))
        model = lm.fit_language_model(docs.where("doc_id % 4 > 0"))
        counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in [*(t or "").lower().split(), None])
        n, v = sum(counts.values()), len(counts)
        assert (model.tokens, model.distinct) == (n, v)
        for row in lm.score_likelihood(docs, model).collect():
            tokens = [*(row.text or "").lower().split(), None]
            assert row.n_tokens == len(tokens) and row.n_known == sum(t in counts for t in tokens)
            assert math.isclose(row.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens), rel_tol=1e-9)
            if row.doc_id % 16 == 0:
                assert math.isclose(row.score, scores_by_hand(model, row.text or ""), rel_tol=1e-4)
        monkeypatch.undo()


def test_likelihood_takes_odd_rows(spark):
    odd = odd_documents(spark)
    rows = lm.score_likelihood(odd, lm.fit_language_model(odd)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 4), (1, 1), (2, 1), (3, 1), (4, 2), (4, 2), (5, 80_001), (6, 5)]
    empty = spark.createDataFrame([], DOCUMENTS)
    assert lm.score_likelihood(empty, lm.fit_language_model(empty)).count() == 0
