import hashlib
import itertools
import random
import re

from coldtrace.llm import conversations
from coldtrace.llm.conversations import DONE, best_chain, lightest, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def all_repairs(roles, faults, most_inserts):
    """Every sequence of edits that leaves (s?(ua)+)?, with its cost."""
    found = {}
    row_edits = itertools.product("KRD", repeat=len(roles))
    for edits in row_edits:
        for n in range(most_inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(roles) + 1), n):
                audit = "".join("I" * places.count(i) + e for i, e in enumerate(edits)) + "I" * places.count(len(roles))
                cost, options, at = 0, [""], 0
                for e in audit:
                    if e == "I":
                        cost, options = cost + 2, [o + r for o in options for r in "ua"]
                        continue
                    if e != "D":
                        cost += (2 if e == "R" else 0) + (faults[at] == "t") + (1000 if faults[at] in "bd" else 0)
                        options = [o + r for o in options for r in ("ua" if e == "R" else roles[at])]
                    else:
                        cost += 3
                    at += 1
                if cost < 1000 and any(re.fullmatch("(s?(ua)+)?", o) for o in options):
                    found[audit] = cost
    return min((cost, audit) for audit, cost in found.items())


def test_the_lightest_repair_equals_a_search_of_all(monkeypatch):
    draw = random.Random(2)
    for _ in range(120):
        size = draw.randint(0, 5)
        roles, faults = "".join(draw.choices("suuaa?", k=size)), "".join(draw.choices("---tbd", k=size))
        assert lightest(roles, faults)[DONE] == all_repairs(roles, faults, 2), (roles, faults)


def test_blocks_give_the_repair_of_the_whole():
    draw = random.Random(4)
    for _ in range(300):
        size = draw.randint(2, 14)
        roles, faults = "".join(draw.choices("suuaa?", k=size)), "".join(draw.choices("---tbd", k=size))
        cuts = [0, *sorted(draw.sample(range(1, size), draw.randint(1, min(4, size - 1)))), size]
        blocks = []
        for a, b in itertools.pairwise(cuts):
            found = [(enter, leave, *way) for enter in ((0,) if a == 0 else range(4)) for leave, way in lightest(roles[a:b], faults[a:b], enter, b == size).items()]
            order = sorted({w[3] for w in found})
            blocks.append([{"enter": e, "leave": to, "cost": c, "place": order.index(x), "edits": x} for e, to, c, x in found])
        parts = [next(w for w in ways if (w["enter"], w["leave"]) == step) for ways, step in zip(blocks, best_chain(blocks), strict=True)]
        assert (sum(w["cost"] for w in parts), "".join(w["edits"] for w in parts)) == lightest(roles, faults)[DONE]


def report(rows):
    """The report of one conversation's rows, from the definitions."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    turns = {r[1] for r in rows} - {None}
    roles, texts = [r[2] or "" for r in rows], [r[3] or "" for r in rows]
    faults = "".join("b" if not (end := re.sub("[\x20\x09-\x0D]+$", "", t)) else "d" if (r, t) in list(zip(roles, texts))[:i] else "-" if end[-1] in ".!?" else "t"
                     for i, (r, t) in enumerate(zip(roles, texts)))
    cost, audit = lightest("".join(r[:1] or "?" for r in roles), faults)[DONE]
    lines, at = [], 0
    for edit in audit:
        speaker = "user" if not lines or lines[-1][0] != "u" else "assistant"
        if edit != "D":
            lines.append(f"{roles[at]}:{texts[at]}" if edit == "K" else f"{speaker}:{texts[at] if edit == 'R' else ''}")
        at += edit != "I"
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_equal_the_definitions_also_where_conversations_are_cut(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_BITS", 2)
    draw = random.Random(8)
    rows = []
    for conv in (None, *range(1, 60)):  # made-up chats with all kinds of faults
        for turn in range(draw.choice((1, 2, 5, 9, 40))):
            text = draw.choice(("Yes.", "no", " \t", "", None, f"Words {turn}.", f"Cut {turn}", f"End {turn}! \n", "é?"))
            rows += [(conv, draw.choice((turn, turn, turn, turn + 2, None)), draw.choice(("user", "assistant", "user", "assistant", "system", "tool", None)), text)] * draw.choice((1, 1, 1, 2))
    draw.shuffle(rows)
    found = repair_report(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {c: report([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert len(found) == len({r[0] for r in rows})


def test_edits_carry_texts_and_an_empty_table_has_none(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hi there."), (1, 2, "user", "Hello."), (1, 3, "user", "Bye")]
    extra = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", edit string, block int")
    found = repair_conversations(extra).orderBy("block", "step").collect()
    assert [(r.edit, r.fault, r.new_role, r.new_text) for r in found] == [
        ("K", None, "user", "Hello."), ("I", None, "assistant", ""), ("K", None, "user", "Hi there."), ("D", "duplicate", None, None),
        ("R", "truncated", "assistant", "Bye")]
    assert repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
