"""SentencePiece encoding and decoding of texts of any length.

The byte-pair encoding of a text is the one way to cut it into pieces such that any
two neighbours, encoded by themselves, stay as they are. Written as weights, a pair
costs nothing or minus infinity, and the encoding is the best path in max-plus
algebra. That makes giant documents divisible: they are cut anywhere into chunks;
each chunk yields a matrix from the pieces that may cross its start to those that may
cross its end; the matrices are multiplied in order, which fixes the piece at every
cut; and every chunk is then traced back on its own.

No piece continues over the start of a word, so between the first and the last word
of a chunk there is one state only. Whole words are encoded by the model's library,
each different word of a batch of texts once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.text import free_name, quoted, small_batches, with_fields

SPACE = "▁"
MARK = "\udc81"  # stands for a literal SPACE character while encoding; no valid text has it
CHUNK = 32_768  # characters; longer texts are cut
WORDS_AT_ONCE = 50_000  # whose ids are held as Python numbers
CACHED_PAIRS = 50_000

_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")

# A state at a cut: how far the piece before it reaches beyond the cut, and the piece.
State = tuple[int, str]
BEGIN: State = (0, "")
Matrix = dict[State, set[State]]  # entries of 0; all others are minus infinity

_IDS = pa.list_(pa.int32())


class Coder:
    """A piece model in a worker."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        usable = (i for i in range(len(self.library)) if not (
            self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i)))
        self.ids = {self.library.id_to_piece(i): i for i in usable}
        self.longest = max(map(len, self.ids))
        self.first_byte = self.library.piece_to_id("<0x00>")
        self.pairs: dict[tuple[str, str], bool] = {}

    def prepared(self, text: str) -> str:
        return SPACE + text.replace(SPACE, MARK).replace(" ", SPACE)

    def plain(self, prepared: str) -> str:
        return prepared[1:].replace(SPACE, " ").replace(MARK, SPACE)

    def piece_ids(self, piece: str) -> list[int]:
        """A piece's id, or the ids of its bytes where it is a character that the model lacks."""
        known = self.ids.get(piece)
        return [known] if known is not None else [self.first_byte + b for b in piece.replace(MARK, SPACE).encode()]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text, null for null. A word is encoded once however often these texts have it."""
        known = pc.fill_null(texts.cast(pa.string()), "")
        spaced = pc.binary_join_element_wise(pc.if_else(pc.equal(known, ""), "", " "), known, "")
        _, ends, content = spaced.buffers()
        ends = np.frombuffer(ends, np.int32, len(spaced) + 1)
        if not ends[-1]:
            return pa.array([[] if t else None for t in texts.is_valid().to_pylist()], _IDS)
        # Words begin where blanks begin, and with their text.
        blank = np.frombuffer(content, np.uint8, ends[-1]) == ord(" ")
        begins = np.append(True, blank[1:] & ~blank[:-1])
        begins[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.append(np.flatnonzero(begins), ends[-1]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), content).dictionary_encode()
        some = (words.dictionary[at:at + WORDS_AT_ONCE] for at in range(0, len(words.dictionary), WORDS_AT_ONCE))
        ids = pa.concat_arrays([self.word_ids(w.to_numpy(zero_copy_only=False)) for w in some]).take(words.indices)
        text_ends = ids.offsets.to_numpy()[np.searchsorted(starts, ends)]
        return pa.ListArray.from_arrays(pa.array(text_ends), ids.values, mask=texts.is_null())

    def word_ids(self, words: Sequence[str]) -> pa.ListArray:
        """Ids of single words, each given with the blanks before it."""
        ids = self.library.encode([w[1:] for w in words], num_threads=1)
        for number, word in enumerate(words):
            if word == " " or SPACE in word:  # the library reads nothing, or a blank
                ids[number] = [i for piece in self.merge(self.prepared(word[1:])) for i in self.piece_ids(piece)]
        return pa.array(ids, _IDS)

    def encode_words(self, prepared: str) -> np.ndarray:
        """Ids of a stretch of whole words."""
        return self.encode(pa.array([self.plain(prepared)])).values.to_numpy()

    def merge(self, text: str) -> list[str]:
        """Byte-pair encoding: joins the best neighbours, the leftmost of equals, as long as their union is a piece."""
        parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        joinable: list[tuple[float, int, str]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(parts) and (union := parts[at] + parts[after[at]]) in self.ids:
                heappush(joinable, (-self.library.get_score(self.ids[union]), at, union))

        for at in range(len(parts)):
            offer(at)
        while joinable:
            _, at, union = heappop(joinable)
            if not parts[at] or after[at] >= len(parts) or parts[at] + parts[after[at]] != union:
                continue  # one of the two has been joined since
            gone = after[at]
            parts[at], parts[gone], after[at] = union, "", after[gone]
            if after[at] < len(parts):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [p for p in parts if p]

    def stays(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces are what their union is encoded as."""
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        if (left, right) not in self.pairs:
            self.pairs[left, right] = self.merge(left + right) == [p for p in (left, right) if p]
        return self.pairs[left, right]

    def paths(self, text: str, begin: int, piece: str, end: int) -> dict[tuple[int, str], tuple[int, str] | None]:
        """Pieces that can follow ``piece`` from ``begin`` on, up to those that reach ``end``, each with the one before it."""
        before: dict[tuple[int, str], tuple[int, str] | None] = {(begin, piece): None}
        at: dict[int, list[str]] = {begin: [piece]}
        for place in range(begin, end):
            for left in at.pop(place, ()):
                for size in range(1, min(self.longest, len(text) - place) + 1):
                    right = text[place:place + size]
                    if (size == 1 or right in self.ids) and (place + size, right) not in before and self.stays(left, right):
                        before[place + size, right] = (place, left)
                        at.setdefault(place + size, []).append(right)
        return before

    def crossing(self, text: str, cut: int) -> list[State]:
        """All states possible at a cut: pieces that hold the character before it."""
        return [(end - cut, piece) for start in range(max(0, cut - self.longest), cut) for end in range(cut, min(len(text), start + self.longest) + 1)
                if ((piece := text[start:end]) in self.ids or end - start == 1) and self.stays("", piece)]

    def matrix(self, text: str, begin: int, end: int) -> Matrix:
        """From each state at ``begin`` to those at ``end`` that a path leads to; the text has some context on both sides."""
        entries = self.crossing(text, begin) if begin else [BEGIN]
        exits = lambda found: {(place - end, piece) for place, piece in found if place >= end}
        starts = [m.start() for m in _START.finditer(text, begin, end)]
        if not starts:
            return {s: exits(self.paths(text, begin + s[0], s[1], end)) if begin + s[0] < end else {(begin + s[0] - end, s[1])} for s in entries}
        after = exits(self.paths(text, starts[-1], "", end))
        return {s: after for s in entries if any(p == starts[0] for p, _ in self.paths(text, begin + s[0], s[1], starts[0]))}

    def trace(self, text: str, begin: int, end: int, entry: State, leave: State) -> tuple[list[int], str, list[int]]:
        """What starts in the chunk, given the states at both cuts: ids of first pieces, the whole words after them, ids of last pieces."""

        def back(start: int, piece: str, goal: tuple[int, str] | int) -> list[int]:
            found = self.paths(text, start, piece, goal if isinstance(goal, int) else end)
            last = goal if isinstance(goal, tuple) else next(k for k in found if k[0] == goal)
            pieces = []
            while found[last] is not None:
                pieces.append(last[1])
                last = found[last]
            return [i for p in reversed(pieces) for i in self.piece_ids(p)]

        goal = (end + leave[0], leave[1])
        if begin + entry[0] >= end:
            return [], "", []
        starts = [m.start() for m in _START.finditer(text, begin, end)]
        if not starts:
            return back(begin + entry[0], entry[1], goal), "", []
        return back(begin + entry[0], entry[1], starts[0]), self.plain(text[starts[0]:starts[-1]]), back(starts[-1], "", goal)


def multiplied(first: Matrix, second: Matrix) -> Matrix:
    """The max-plus product of the matrices of two neighbouring stretches."""
    return {s: reached for s, middle in first.items() if (reached := set().union(*(second.get(m, ()) for m in middle)))}


def states_at_cuts(matrices: list[Matrix], last: int = 0) -> list[State]:
    """The state at every cut of a text, both ends included, on the one path that ends with the text."""
    so_far = [matrices[0]]
    for matrix in matrices[1:]:
        so_far.append(multiplied(so_far[-1], matrix))
    state = next(s for s in so_far[-1][BEGIN] if s[0] == last)
    states = [state]
    for before, matrix in zip(reversed(so_far[:-1]), reversed(matrices[1:]), strict=True):
        state = next(s for s in before[BEGIN] if state in matrix.get(s, ()))
        states.append(state)
    return [BEGIN, *reversed(states)]


def default_model() -> str:
    """The piece model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _model(frame: DataFrame, path: str | None):
    with open(path or default_model(), "rb") as file:  # half a megabyte, sent to the workers
        return small_batches(frame).sparkSession.sparkContext.broadcast(file.read())


def _texts(library: sentencepiece.SentencePieceProcessor, encoded: pa.ListArray) -> pa.Array:
    """The text that each list of ids stands for, null for null."""
    numbers, ends = encoded.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(encoded), 0).to_numpy())
    # One text's ids at a time: as Python numbers they take nine times their room.
    texts = (library.decode(part.tolist()) for part in np.split(numbers, ends[:-1]))
    return pa.array([text if known else None for text, known in zip(texts, encoded.is_valid().to_pylist(), strict=True)], pa.string())


_MATRIX = "array<struct<reach:long,piece:binary,reached:array<struct<reach:long,piece:binary>>>>"
_STATE = pa.struct([("reach", pa.int64()), ("piece", pa.binary())])
_raw = lambda piece: piece.encode("utf-8", "surrogatepass")
_row = lambda state: {"reach": state[0], "piece": _raw(state[1])}
_state = lambda row: (row["reach"], row["piece"].decode("utf-8", "surrogatepass"))


def encode_documents(documents: DataFrame, *, text: str = "text", model: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """Add ``pieces``, the ids of each whole text, exactly as the model's own library encodes it.

    Also adds ``restored``: whether decoding these ids gives the text again. Texts of more than ``chunk``
    characters are cut, and their chunks spread over all tasks. A literal U+2581, which the library takes for a
    blank, is kept as bytes. A null text has null pieces, which stand for it; an empty one has none.
    Repeated rows are each encoded. Columns of these names are replaced.
    """
    shared = _model(documents, model)

    # Encoded and decoded in one step: two would keep two workers with a model each for every core.
    @F.arrow_udf("pieces array<int>, restored boolean")
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = Coder(shared.value)
        for texts in batches:
            encoded = coder.encode(texts)
            restored = pc.fill_null(pc.equal(_texts(coder.library, encoded), texts), True)
            yield pa.StructArray.from_arrays([encoded, restored], ["pieces", "restored"])

    @F.arrow_udf("array<struct<begin:int,end:int,part:binary>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = Coder(shared.value)
        for texts in batches:
            parts = []
            for t in map(coder.prepared, texts.to_pylist()):
                around = [(max(0, at - coder.longest), at, min(len(t), at + chunk)) for at in range(0, len(t), chunk)]
                parts.append([{"begin": at - first, "end": end - first, "part": _raw(t[first:end + coder.longest])} for first, at, end in around])
            yield pa.array(parts, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("part", pa.binary())])))

    @F.arrow_udf(_MATRIX)
    def transfer(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        coder = Coder(shared.value)
        for columns in batches:
            found = [coder.matrix(part.decode("utf-8", "surrogatepass"), begin, end) for part, begin, end in zip(*(c.to_pylist() for c in columns), strict=True)]
            yield pa.array([[_row(s) | {"reached": list(map(_row, to))} for s, to in m.items()] for m in found],
                           pa.list_(pa.struct([*_STATE, ("reached", pa.list_(_STATE))])))

    @F.arrow_udf("array<struct<reach:long,piece:binary>>")
    def combine(chains: pa.Array) -> pa.Array:
        matrices = ([{_state(e): set(map(_state, e["reached"])) for e in matrix} for matrix in chain_] for chain_ in chains.to_pylist())
        return pa.array([list(map(_row, states_at_cuts(m))) for m in matrices], pa.list_(_STATE))

    @F.arrow_udf("array<int>")
    def trace(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        coder = Coder(shared.value)
        for columns in batches:
            found = [coder.trace(part.decode("utf-8", "surrogatepass"), begin, end, _state(entry), _state(leave))
                     for part, begin, end, entry, leave in zip(*(c.to_pylist() for c in columns), strict=True)]
            words = coder.encode(pa.array([words for _, words, _ in found], pa.string()))
            yield pa.array([np.concatenate([np.array(first, np.int32), ids.values.to_numpy(), np.array(last, np.int32)])
                            for (first, _, last), ids in zip(found, words, strict=True)], _IDS)

    content = F.col(quoted(text))
    key, ids = (free_name(documents.columns, n) for n in ("giant", "giant_ids"))
    giant = F.coalesce(F.length(content) > chunk, F.lit(False))
    giants = documents.where(giant).withColumn(key, F.sha2(content, 256))
    # Equal giant texts are encoded once.
    distinct = giants.groupBy(F.col(quoted(key)).alias("id")).agg(F.first(content).alias("text"))
    chunks = distinct.select("id", F.posexplode(cut("text")).alias("number", "chunk")).select("id", "number", "chunk.*").repartition("id", "number")
    linked = chunks.withColumn("matrix", transfer("part", "begin", "end"))
    # One row per text. A text holds 2 GB at most, hence at most 65,536 chunks with a few states each.
    ordered = linked.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("number", "matrix"))).alias("all"))
    fixed = ordered.select("id", combine(F.transform("all", lambda c: c["matrix"])).alias("states"))
    cuts = fixed.select("id", F.posexplode(F.expr("transform(slice(states, 2, size(states) - 1), (s, i) -> struct(states[i] AS entry, s AS leave))"))
                        .alias("number", "cut"))
    traced = chunks.join(cuts, ["id", "number"]).select("id", "number", trace("part", "begin", "end", "cut.entry", "cut.leave").alias("ids"))
    joined = traced.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("number", "ids"))).alias("all")).select(
        F.col("id").alias(key), F.flatten(F.transform("all", lambda c: c["ids"])).alias(ids))
    rest = [c for c in documents.columns if c.lower() not in ("pieces", "restored")]
    short = with_fields(documents.where(~giant), whole(content), ("pieces", "restored"))
    back = free_name([*documents.columns, key, ids], "back")
    long = decode_documents(giants.join(joined, key), pieces=ids, text=back, model=model)
    return short.union(long.select(*map(quoted, rest), F.col(quoted(ids)).alias("pieces"), (F.col(quoted(back)) == content).alias("restored")))


def decode_documents(encoded: DataFrame, *, pieces: str = "pieces", text: str = "decoded", model: str | None = None) -> DataFrame:
    """Add the text that the ids stand for; null where they are null. A column of that name is replaced."""
    shared = _model(encoded, model)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for ids in batches:
            yield _texts(library, ids)

    return with_fields(encoded, F.struct(decoded(F.col(quoted(pieces))).alias(text)), (text,))
