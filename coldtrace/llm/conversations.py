"""Repair of conversations: the cheapest edits that leave turns alternating from user to assistant.

Turns can be blank, repeated, cut off or given to the wrong speaker. A repair is derived
turn by turn. An item of the derivation says how many turns are done and who spoke last;
keeping, reassigning, deleting or inserting a turn leads to another item, at a cost. An
agenda takes the lightest item first, by cost and then by the letters of its edits. Every
step adds to both, so an item is final once it is taken, and the first complete
conversation taken is the answer.

Long conversations are cut into blocks. Each block is derived from every speaker that
may come before it; the lightest way through all blocks then needs only their costs
and the order of their edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldtrace.llm.text import quoted, small_batches
from coldtrace.session import new_run_dir

BLOCK_BITS = 9  # turns of a conversation are cut at every 512th row at the latest
SPACE = " \t\n\v\f\r"

NOBODY, SYSTEM, USER, ASSISTANT, DONE = range(5)  # who spoke last
FOLLOWS = {(NOBODY, "s"): SYSTEM, (NOBODY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; keeping a turn is free

Way = tuple[int, str]  # cost, and the initials of the edits


def _answer(last: int) -> int:
    """Whose turn it is."""
    return ASSISTANT if last == USER else USER


def lightest(roles: str, faults: str, before: int = NOBODY, closing: bool = True) -> dict[int, Way]:
    """The lightest way through some turns to each speaker that can be last; to ``DONE`` if the conversation ends here.

    ``roles`` has the initial of each turn's role; ``faults`` has ``b`` for a blank turn,
    ``d`` for a duplicate, ``t`` for one that is cut off, and anything else for a sound one. Only a
    closing stretch may end with insertions: others leave them to the next.
    """
    found: dict[int, Way] = {}
    final: set[tuple[int, int]] = set()
    agenda = [(0, "", 0, before)]
    while agenda:
        cost, edits, at, last = heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        step = lambda price, edit, to, speaker, cost=cost, edits=edits: heappush(agenda, (cost + price, edits + edit, to, speaker))
        if at == len(roles):
            if not closing:
                found[last] = cost, edits
                continue
            if last in (NOBODY, ASSISTANT):
                return {DONE: (cost, edits)}
        else:
            step(DELETE, "D", at + 1, last)
            if faults[at] not in "bd":
                extra = CUT_OFF if faults[at] == "t" else 0
                step(REROLE + extra, "R", at + 1, _answer(last))
                if (last, roles[at]) in FOLLOWS:
                    step(extra, "K", at + 1, FOLLOWS[last, roles[at]])
        step(INSERT, "I", at, _answer(last))
    return found


def best_chain(blocks: list[list[dict]]) -> list[tuple[int, int]]:
    """Who spoke last before and after each block on the lightest way through all of them.

    Each block has its ways as ``enter``, ``leave``, ``cost`` and ``place``, the place of its edits among
    the block's own in alphabetical order. Edits up to the end of a block are never the
    beginning of others, so their order is settled there.
    """
    reached = {NOBODY: (0, 0)}  # cost, and place among the edits so far
    back = []
    for ways in blocks:
        best: dict[int, tuple] = {}
        for way in ways:
            if way["enter"] in reached:
                cost, place = reached[way["enter"]]
                found = (cost + way["cost"], place, way["place"], way["enter"])
                best[way["leave"]] = min(found, best.get(way["leave"], found))
        places = {p: i for i, p in enumerate(sorted({b[1:3] for b in best.values()}))}
        reached = {leave: (b[0], places[b[1:3]]) for leave, b in best.items()}
        back.append({leave: b[3] for leave, b in best.items()})
    state, chain = DONE, []
    for enters in reversed(back):
        chain.append((enters[state], state))
        state = enters[state]
    return chain[::-1]


def edited(roles: str, edits: str, before: int) -> list[tuple[str, int | None, str | None]]:
    """Each edit with the number of its turn (none for an insertion) and the new role, if it gives one."""
    last, at, steps = before, 0, []
    for edit in edits:
        gives = edit in "RI"
        if edit != "D":
            last = _answer(last) if gives else FOLLOWS[last, roles[at]]
        steps.append((edit, None if edit == "I" else at, ROLES[last] if gives else None))
        at += edit != "I"
    return steps


_WAYS = "array<struct<enter:int,leave:int,cost:long,place:int,edits:string>>"


def _ways(roles: pa.Array, faults: pa.Array, opening: pa.Array, closing: pa.Array) -> pa.Array:
    rows = []
    for r, f, first, last in zip(*(c.to_pylist() for c in (roles, faults, opening, closing)), strict=True):
        found = [(enter, leave, *way) for enter in ((NOBODY,) if first else (NOBODY, SYSTEM, USER, ASSISTANT))
                 for leave, way in lightest(r, f, enter, last).items()]
        places = {e: i for i, e in enumerate(sorted({w[3] for w in found}))}
        rows.append([{"enter": a, "leave": b, "cost": cost, "place": places[edits], "edits": edits} for a, b, cost, edits in found])
    kind = pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("place", pa.int32()), ("edits", pa.string())])
    return pa.array(rows, pa.list_(kind))


_CHAIN = "array<struct<enter:int,leave:int>>"


def _chain(blocks: pa.Array) -> pa.Array:
    return pa.array([[{"enter": a, "leave": b} for a, b in best_chain(ways)] for ways in blocks.to_pylist()],
                    pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32())])))


_STEPS = "array<struct<edit:string,at:int,new_role:string>>"


def _steps(roles: pa.Array, edits: pa.Array, before: pa.Array) -> pa.Array:
    return pa.array([[dict(zip(("edit", "at", "new_role"), s, strict=True)) for s in edited(*row)] for row in zip(*(c.to_pylist() for c in (roles, edits, before)), strict=True)],
                    pa.list_(pa.struct([("edit", pa.string()), ("at", pa.int32()), ("new_role", pa.string())])))


def repair_conversations(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that make every conversation alternate between user and assistant, after at most one system turn.

    Returns one row per edit: ``conv_id``; ``block`` and ``step``, which order a conversation's edits;
    ``edit`` (K keep, R reassign, D delete, I insert); the turn's own ``turn`` and ``role``; ``fault``
    (``blank``, ``duplicate``: role and text were there before, ``truncated``: no closing mark at the end, or null);
    and, unless it is deleted, ``new_role`` and ``new_text``. Blank and duplicate turns are always deleted.

    Turns are taken by ``turn``, nulls first; those with equal numbers by role, then by text (by its first
    32 characters and then a digest). A null role or text is an empty one. Turns with a null ``conv_id``
    are one conversation. Repeated rows are duplicates. A conversation of any length is spread over many tasks.
    """
    folder = new_run_dir(turns.sparkSession, "repairs")
    trimmed = F.rtrim(F.col("text"), F.lit(SPACE))
    rows = turns.select(F.struct(F.col(quoted(conv_id)).alias("id")).alias("conv"), F.col(quoted(turn)).alias("turn"),
                        F.coalesce(F.col(quoted(role)), F.lit("")).alias("role"), F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    keys = rows.select("conv", "turn", "role", F.substring("text", 1, 32).alias("head"), "digest", F.monotonically_increasing_id().alias("copy"), F.when(
        trimmed == "", "b").when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "t").otherwise("-").alias("fault"))
    order = ("conv", "turn", "role", "head", "digest", "copy")
    keys.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv", "turn", "role", "digest", "fault", F.monotonically_increasing_id().alias("place")).write.parquet(f"{folder}/turns.parquet")
    ordered = turns.sparkSession.read.parquet(f"{folder}/turns.parquet")

    again = ordered.groupBy("conv", "role", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    judged = ordered.join(again, ["conv", "role", "digest"], "left").withColumn(
        "fault", F.when((F.col("fault") != "b") & (F.col("place") > F.col("first")), "d").otherwise(F.col("fault")))
    blocks = judged.groupBy("conv", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "turn", "role", "fault", "digest"))).alias("turns"))
    ends = blocks.groupBy("conv").agg(F.min("block").alias("opening"), F.max("block").alias("closing"))
    initials = F.array_join(F.transform("turns", lambda t: F.when(F.substring(t["role"], 1, 1).isin("s", "u", "a"), F.substring(t["role"], 1, 1)).otherwise("?")), "")
    faults = F.array_join(F.transform("turns", lambda t: t["fault"]), "")
    blocks.join(ends, "conv").select(
        "conv", "block", "turns", initials.alias("roles"), faults.alias("faults"), (F.col("block") == F.col("opening")).alias("opening"), (F.col("block") == F.col("closing")).alias("closing")
    ).withColumn("ways", F.arrow_udf(_ways, _WAYS)("roles", "faults", "opening", "closing")).write.parquet(f"{folder}/blocks.parquet")
    solved = turns.sparkSession.read.parquet(f"{folder}/blocks.parquet")

    whole = F.col("opening") & F.col("closing")
    # One short row for every 512 turns of a conversation, without their edits.
    costs = F.transform("ways", lambda w: w.dropFields("edits"))
    chains = solved.where(~whole).groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", costs.alias("ways")))).alias("all"))
    chains = chains.select("conv", F.explode(F.arrays_zip(F.transform("all", lambda b: b["block"]).alias("block"), F.arrow_udf(_chain, _CHAIN)(F.transform("all", lambda b: b["ways"])).alias("way"))).alias("c"))
    chosen = chains.select("conv", F.col("c.block").alias("block"), F.col("c.way").alias("way"))
    fits = lambda w: (w["enter"] == F.col("way.enter")) & (w["leave"] == F.col("way.leave"))
    long = solved.where(~whole).join(chosen, ["conv", "block"]).withColumn("way", F.filter("ways", fits)[0])
    ways = solved.where(whole).withColumn("way", F.col("ways")[0]).unionByName(long)
    steps = ways.select("conv", "block", "turns", F.posexplode(F.arrow_udf(_steps, _STEPS)("roles", "way.edits", "way.enter")).alias("step", "s"))
    own = F.get("turns", F.col("s.at"))
    edits = steps.select("conv", "block", "step", "s.edit", own["turn"].alias("turn"), own["role"].alias("role"), own["digest"].alias("digest"), F.element_at(
        F.create_map(*map(F.lit, ("b", "blank", "d", "duplicate", "t", "truncated", "-", None))), own["fault"]).alias("fault"), F.coalesce("s.new_role", own["role"]).alias("new_role"))

    # Of equal turns at most one is kept, so each text is sent once.
    stays = F.col("edit").isin("K", "R")
    texts = rows.groupBy("conv", "role", "digest").agg(F.first("text").alias("new_text"))
    kept = edits.where(stays).join(texts, ["conv", "role", "digest"]).select(*edits.columns, "new_text")
    others = edits.where(~stays).withColumn("new_text", F.when(F.col("edit") == "I", "")).withColumn("new_role", F.when(F.col("edit") == "I", F.col("new_role")))
    return kept.union(others).select(F.col("conv.id").alias("conv_id"), "block", "step", "edit", "turn", "role", "fault", "new_role", "new_text")


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``.

    ``gaps`` (turn numbers missing between the first and the last), how many turns are ``blank``, ``duplicate``
    or ``truncated``, ``illegal`` (neighbours of which the second may not follow the first), the ``cost`` and the
    initials of all edits (``audit``), and the SHA-256 of the repaired ``role:text`` lines. A
    conversation's rows pass through one task in order, as that digest demands; none is held there.
    """
    key = T.StructType([edits.schema["conv_id"]])
    schema = T.StructType([*key, *(T.StructField(n, T.LongType()) for n in REPORT), T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            closed = []
            for conv, _, _, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.conv != conv:
                    closed += [now.row()] if now else []
                    now = _Report(conv)
                now.add(*row)
            kind = batch.schema.field(0).type
            if closed:
                yield out(closed, kind)
        if now:
            yield out([now.row()], kind)

    def out(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * len(REPORT), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], schema.names)

    columns = ("conv_id", "block", "step", "edit", "turn", "role", "fault", "new_role", "new_text")
    return small_batches(edits).select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "block", "step").mapInArrow(summed_up, schema)


class _Report:
    """Running sums of one conversation."""

    def __init__(self, conv):
        self.conv, self.first, self.turn, self.numbers, self.before = conv, None, None, 0, None
        self.counts, self.illegal, self.cost, self.audit = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0, []
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, edit: str, turn: int | None, role: str | None, fault: str | None, new_role: str | None, new_text: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{new_role}:{new_text}".encode())
            self.empty = False
        if edit == "I":
            return
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.numbers = turn, self.numbers + 1
        if fault:
            self.counts[fault] += 1
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.numbers if self.numbers else 0
        return self.conv, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()
