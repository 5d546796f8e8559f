"""Credentials in texts, tagged by a linear-chain conditional random field.

Three patterns name the certain cases: values assigned to a password or key, cloud
access keys, and long hexadecimal strings. A chain model tags every token as the
beginning of a secret, inside or outside one, from its shape, its neighbours and
the file around it. It is trained on what the patterns find in the corpus, with
the found values also redrawn from other alphabets, so that it recognises
credentials the patterns do not describe. Tokens that a pattern covers keep their
tag when the chain is decoded.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.text import quoted, small_batches, with_fields
from coldtrace.session import new_run_dir

KINDS = ("assign", "access", "hex", "secret")  # the last is what the chain adds
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_HEX_BYTES = bytes(104 if chr(c) in "0123456789abcdef" else 32 for c in range(256))

_CREDENTIAL = re.compile(rb"pass|pwd|secret|token|key|auth|bearer|credential|private|login")

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = (
    "always", "under 8 characters", "8 to 11", "12 to 19", "20 to 39", "40 or more", "digits only", "hexadecimal with letters",
    "capitals and digits", "both cases and digits", "plain word", "symbols inside", "two dots or more", "alternates often",
    "12 or more and alternates often", "ten distinct characters or more", "quote before", "quote after", "in an opened quote", "assigned",
    "credential word before", "next to a credential word", "assigned to a credential word", "holds a credential word", "part of an address",
    "one character after the token before", "one symbol after the token before", "further word in an opened quote", "credential word in file", "many long tokens with digits in file")

# Bytes of a token: letters, digits, + / _ . - and all that is not ASCII; also =, unless more of a token follows it.
_IN_TOKEN = np.array([c >= 128 or chr(c).isalnum() or chr(c) in "+/_.-=" for c in range(256)])
_DIGITS, _LOWER, _UPPER = (sum(1 << i for i in part) for part in (range(10), range(10, 36), range(36, 62)))
_HEX_DIGITS = sum(1 << i for i in (*range(16), *range(36, 42)))
_SYMBOL, _OTHER = 1 << 62, 1 << 63
_CHARACTERS = np.zeros(256, np.uint64)  # a bit for each letter and digit, one for symbols and one for all that is not ASCII
for _i, _c in enumerate(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"):
    _CHARACTERS[_c] = 1 << _i
_CHARACTERS[list(b"+/_-=")] = _SYMBOL
_CHARACTERS[128:] = _OTHER
_CLASSES = np.array([1 if 48 <= c <= 57 else 2 if 65 <= c <= 90 else 3 if 97 <= c <= 122 else 0 for c in range(256)], np.uint8)
_QUOTE, _ASSIGN_SIGN, _ADDRESS, _BLANK, _OPENER, _SKIPPED = (1 << i for i in range(6))
_ROLES = np.array([sum(role for role, members in ((_QUOTE, "'\""), (_ASSIGN_SIGN, ":="), (_ADDRESS, "@/:"), (_BLANK, " \t\n\r"),
                                                  (_OPENER, " \t\n:=("), (_SKIPPED, " '\"")) if chr(c) in members) for c in range(256)], np.uint8)
_PAD = 32  # blanks around each text: more than any feature looks back
SLICE_BYTES = 500_000  # texts of about this size together are described at once


class Span(NamedTuple):
    kind: int
    start: int
    end: int
    value: int  # where the credential itself starts


def pattern_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each pattern that are long enough, by place and kind."""
    raw = text.encode()
    lower = raw.lower()
    spans = []
    if any(k in lower for k in _KEYWORDS):
        spans += [Span(0, m.start(), m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in raw:
        spans += [Span(1, m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"h" * 24 in raw.translate(_HEX_BYTES):
        spans += [Span(2, m.start(), m.end(), m.start()) for m in _HEX.finditer(text) if len(m[0]) >= 24]
    return sorted(spans, key=lambda s: (s.start, s.kind))


class Tokens(NamedTuple):
    """All tokens of some texts in order: places in their own text's UTF-8 bytes, and ``FEATURES`` as bits."""

    starts: np.ndarray
    ends: np.ndarray
    bits: np.ndarray
    bounds: np.ndarray  # the first token of each text, and the end

    def of(self, text: int) -> Tokens:
        part = slice(self.bounds[text], self.bounds[text + 1])
        return Tokens(self.starts[part], self.ends[part], self.bits[part], np.array([0, part.stop - part.start]))


def slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in lists of about ``SLICE_BYTES``; null becomes empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def tokens_of(raws: list[bytes]) -> Tokens:
    blank = b" " * _PAD
    joined = blank + blank.join(raws) + blank
    text = np.frombuffer(joined, np.uint8)
    origins = _PAD + np.cumsum([0, *(len(raw) + _PAD for raw in raws)])
    held = _IN_TOKEN[text]
    equal = text == ord("=")
    held[:-1] &= ~(equal[:-1] & held[1:] & ~equal[1:])
    edges = np.flatnonzero(held[1:] != held[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, origins)
    if not len(starts):
        return Tokens(starts, ends, starts, bounds)
    owner = np.repeat(np.arange(len(raws)), np.diff(bounds))
    origin = origins[owner]
    size = ends - starts
    characters = np.bitwise_or.reduceat(_CHARACTERS[text], edges)[::2]
    digit, lower, upper, symbol = ((characters & np.uint64(bits)) > 0 for bits in (_DIGITS, _LOWER, _UPPER, _SYMBOL))
    classes = _CLASSES[text]
    changed = np.cumsum((classes[1:] != classes[:-1]) & (classes[1:] > 0) & (classes[:-1] > 0), dtype=np.int32)
    changes = changed[ends - 2] - changed[starts - 1]
    alternates = changes * 3 > size + 3
    dots = np.cumsum(text == ord("."), dtype=np.int32)

    before, after = _ROLES[text[starts - 1]], text[ends]
    quotes = np.flatnonzero((text == ord("'")) | (text == ord('"')))
    opens = np.append(_ROLES[text[quotes - 1]] & _OPENER > 0, False)
    last_quote = np.searchsorted(quotes, starts) - 1  # -1 where there is none: the value appended to `opens`
    quoted_here = opens[last_quote] & (np.append(quotes, -1)[last_quote] >= origin)
    at = starts - 1
    for _ in range(4):
        at = at - (_ROLES[text[at]] & _SKIPPED > 0)
    assigned = _ROLES[text[at]] & _ASSIGN_SIGN > 0
    words = [m.span() for m in _CREDENTIAL.finditer(joined.lower())]
    firsts, lasts = np.array([(-99, -99), *words, (len(text), len(text))]).T
    word = np.searchsorted(lasts, starts, side="right") - 1
    named = firsts[word] >= starts - 24
    gap = np.full(len(starts), 9)
    gap[1:] = starts[1:] - ends[:-1]
    sizes = np.diff(origins) - _PAD
    in_file = np.diff(np.searchsorted(firsts, origins)) > 0
    many = np.bincount(owner, digit & (size >= 8), len(raws)) * 200 > sizes
    values = (
        True, size < 8, (size >= 8) & (size < 12), (size >= 12) & (size < 20), (size >= 20) & (size < 40), size >= 40,
        digit & ~upper & ~lower, (upper | lower) & ((characters & ~np.uint64(_HEX_DIGITS)) == 0), upper & digit & ~lower, upper & lower & digit,
        ~digit & ~symbol & (changes <= 2), symbol, dots[ends - 1] - dots[starts - 1] >= 2, alternates,
        alternates & (size >= 12), np.bitwise_count(characters) >= 10, before & _QUOTE > 0, _ROLES[after] & _QUOTE > 0, quoted_here, assigned,
        named, lasts[word] >= starts - 4, named & assigned, firsts[word + 1] < ends, (before & _ADDRESS > 0) | (after == ord("@")),
        gap == 1, (gap == 1) & (before & _BLANK == 0), quoted_here & (gap == 1), in_file[owner], many[owner])
    held = np.zeros((32, len(starts)), bool)
    for row, value in zip(held, values, strict=False):
        row[:] = value
    bits = np.packbits(held, axis=0, bitorder="little").T.copy().view("<u4")[:, 0].astype(np.int64)
    return Tokens(starts - origin, ends - origin, bits, bounds)


def character_starts(raw: bytes) -> np.ndarray:
    """The byte at which each code point starts, and the end."""
    return np.append(np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), len(raw))


def given_tags(tokens: Tokens, spans: list[Span], places: np.ndarray) -> np.ndarray:
    """``BEGIN`` for the first token that a span covers, ``INSIDE`` for its later ones, and ``OUTSIDE`` for all others."""
    tags = np.full(len(tokens.starts), OUTSIDE)
    for span in spans:
        first = np.searchsorted(tokens.ends, places[span.value], side="right")
        last = np.searchsorted(tokens.starts, places[span.end])
        tags[first:last] = INSIDE
        tags[first:min(first + 1, last)] = BEGIN
    return tags


_ALPHABETS = (
    "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
_NAMES = ("pwd = ", "pwd: ", 'passphrase = "', "Authorization: Bearer ", "auth: ", "login = '", "credentials: ", "private_key=")


def redrawn(text: str, span: Span, draw: random.Random) -> tuple[str, Span]:
    """The neighbourhood of a found value with another, made-up one in its place.

    Random characters stand after the same name, another one or none; words, which
    only their name gives away, always have one. Some values have several parts, with
    colons or other signs between them, or blanks where quotes hold them together.
    """
    name = draw.choice((text[span.start:span.value], *_NAMES))
    if draw.random() < 0.4:
        words = ("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(3, 8))) for _ in range(draw.randint(1, 4)))
        between = draw.choice("-_.: ")
        value = between.join(words)
        if between == " ":
            name = name.rstrip("'\"") + '"'
    else:
        alphabet, between = draw.choice(_ALPHABETS), draw.choice(":::!$ ")
        parts = draw.choice((1, 1, 2, 3, 4))
        value = between.join("".join(draw.choices(alphabet, k=draw.randint(8 if parts > 1 else 16, 44 // parts + 4))) for _ in range(parts))
        name = name if draw.random() < 0.5 else draw.choice(("", '"', "key "))
    before = text[max(0, span.start - 40):span.start] + name
    quote = name[-1:] if name[-1:] in ("'", '"') else ""
    at = draw.randrange(len(text))  # what follows is from anywhere in the text
    rest = text[at:at + 120].partition(" ")[2]
    return f"{before}{value}{quote} {rest}", Span(3, len(before), len(before) + len(value), len(before))


_HALF = 31  # more bits than there are features


def _runs(texts: list[str], found: list[list[Span]]) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """Secrets with two tokens before and ten after them, as features and above them the tag; and all other tokens, two in one number."""
    raws = [text.encode() for text in texts]
    tokens = tokens_of(raws)
    others, runs = tokens.bits.copy(), []
    for i, spans in enumerate(found):
        if not spans:
            continue
        own = tokens.of(i)
        tags = given_tags(own, spans, character_starts(raws[i]))
        near = np.convolve(tags != OUTSIDE, np.ones(13))[2:-10] > 0
        coded = own.bits | tags << len(FEATURES)
        edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
        runs += [tuple(coded[a:b].tolist()) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        others[tokens.bounds[i]:tokens.bounds[i + 1]][near] = 0
    place = np.arange(len(others)) - np.repeat(tokens.bounds[:-1], np.diff(tokens.bounds))
    follower = np.where(np.append(place[1:], 0) > 0, np.append(others[1:], 0), 0)  # none after a text's last token
    return runs, (others << _HALF | follower)[place % 2 == 0]


def count_runs(texts: DataFrame) -> DataFrame:
    """``run`` and ``n``: short runs of tokens over all texts of the first column; tasks add up before the shuffle."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(map(list, counts), pa.list_(pa.int64())), pa.array(counts.values(), pa.int64())], ["run", "n"])

        for batch in batches:
            for texts in slices(batch.column(0).to_pylist()):
                found = [pattern_spans(text) for text in texts]
                runs, pairs = _runs(texts, found)
                counts.update(runs)
                changed = [redrawn(text, span, draw) for text, spans in zip(texts, found, strict=True) if spans
                           for draw in [random.Random(len(text))] for span in spans for _ in range(4)]
                if changed:
                    counts.update(_runs([text for text, _ in changed], [[value] for _, value in changed])[0])
                for pair, n in zip(*map(np.ndarray.tolist, np.unique(pairs, return_counts=True)), strict=True):
                    run = tuple(bits for bits in (pair >> _HALF, pair & (1 << _HALF) - 1) if bits)
                    if run:
                        counts[run] += n
            if len(counts) > 200_000:
                yield out()
                counts.clear()
        if counts:
            yield out()

    return texts.mapInArrow(add_up, "run array<long>, n long").groupBy("run").agg(F.sum("n").alias("n"))


class Chain(NamedTuple):
    """Weights of each feature for each tag, and of each tag after another (from, to)."""

    features: np.ndarray
    moves: np.ndarray


_FORBIDDEN = np.array([[0, 0, -1e4], [0, 0, 0], [0, 0, 0]])  # nothing is inside before it begins


def _sum_logs(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def train_chain(runs: list[tuple[list[int], float]], *, rounds: int = 150, rate: float = 0.1, penalty: float = 1e-4) -> Chain:
    """Maximise the conditional likelihood of weighted runs by gradient ascent (Adam), runs of one length at a time."""
    by_length = defaultdict(list)
    for run, weight in runs:
        by_length[len(run)].append((run, weight))
    groups = []
    for members in by_length.values():
        codes = np.array([m[0] for m in members])
        groups.append(((codes[:, :, None] >> np.arange(len(FEATURES)) & 1).astype(float), codes >> len(FEATURES), np.sqrt([m[1] for m in members])))
    total = sum(g[2].sum() for g in groups) or 1.0
    weights = np.zeros((len(FEATURES) + 3, 3))  # features, then moves
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    eye = np.eye(3)
    for step in range(1, rounds + 1):
        slope = -penalty * weights
        moves = weights[-3:] + _FORBIDDEN
        for seen, tags, share in groups:
            n, length = tags.shape
            scores = seen @ weights[:-3]
            ahead, behind = np.empty((length, n, 3)), np.empty((length, n, 3))
            ahead[0], behind[-1] = moves[OUTSIDE] + scores[:, 0], moves[:, OUTSIDE]
            for t in range(1, length):
                ahead[t] = _sum_logs(ahead[t - 1][:, :, None] + moves, 1) + scores[:, t]
            for t in range(length - 2, -1, -1):
                behind[t] = _sum_logs(moves + (scores[:, t + 1] + behind[t + 1])[:, None, :], 2)
            whole = _sum_logs(ahead[-1] + behind[-1], 1)
            expected = np.exp(ahead + behind - whole[None, :, None])
            wrong = (eye[tags] - expected.transpose(1, 0, 2)) * share[:, None, None]
            slope[:-3] += np.einsum("ntf,ntk->fk", seen, wrong) / total
            outer = np.einsum("n,nk->k", share, eye[tags[:, 0]] - expected[0])
            slope[-3 + OUTSIDE] += outer / total
            slope[-3:, OUTSIDE] += np.einsum("n,nk->k", share, eye[tags[:, -1]] - expected[-1]) / total
            for t in range(1, length):
                pair = np.exp(ahead[t - 1][:, :, None] + moves + (scores[:, t] + behind[t])[:, None, :] - whole[:, None, None])
                slope[-3:] += np.einsum("n,nij->ij", share, eye[tags[:, t - 1]][:, :, None] * eye[tags[:, t]][:, None, :] - pair) / total
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights = weights + rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Chain(weights[:-3], weights[-3:] + _FORBIDDEN)


def decode(chain: Chain, scores: np.ndarray) -> list[int]:
    """The most likely tags of a run between tokens outside, from its tokens' scores for each tag."""
    best, back = chain.moves[OUTSIDE] + scores[0], []
    for row in scores[1:]:
        paths = best[:, None] + chain.moves
        back.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + row
    tags = [int((best + chain.moves[:, OUTSIDE]).argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]


def undecided(chain: Chain, scores: np.ndarray, given: np.ndarray) -> np.ndarray:
    """Which tokens can be part of a secret in the most likely tags of the whole text.

    A secret is tagged only if that scores more than leaving its tokens outside. Tokens
    for which no stretch around them can reach that, with the best moves, are outside.
    """
    moves = chain.moves - chain.moves[OUTSIDE, OUTSIDE]
    enter = np.array([moves[:, BEGIN].max(), moves[BEGIN:, INSIDE].max()])
    gain = (scores[:, BEGIN:] + enter).max(axis=1) - scores[:, OUTSIDE]
    spread = 4 * np.ptp(moves[moves > -1e3])
    gain = np.where(given, np.abs(scores[:, BEGIN] - scores[:, INSIDE]) + spread, gain)  # tagged anyway: all it can lend to others
    total = np.append(0, np.cumsum(gain))
    reach = np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total[:-1])
    return given | (reach + moves[BEGIN:, OUTSIDE].max() > 0)


_TABLES: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}  # of the chain last used; a plain value, so workers get it without this package


def chain_tables(chain: Chain) -> tuple[np.ndarray, np.ndarray]:
    """Summed weights for every choice of the first 15 features, and of the others."""
    weights = np.ascontiguousarray(chain.features, float).tobytes()
    if weights not in _TABLES:
        features = np.zeros((30, 3))
        features[:len(FEATURES)] = chain.features
        set_bits = (np.arange(1 << 15)[:, None] >> np.arange(15) & 1).astype(float)
        _TABLES.clear()
        _TABLES[weights] = set_bits @ features[:15], set_bits @ features[15:]
    return _TABLES[weights]


def secrets_of(chain: Chain, texts: list[str]) -> list[list[Span]]:
    """For each text, spans of the patterns and those tagged by the chain that no pattern covers, by place and kind."""
    found = [pattern_spans(text) for text in texts]
    raws = [text.encode() for text in texts]
    tokens = tokens_of(raws)
    if not len(tokens.starts):
        return found
    low, high = chain_tables(chain)
    scores = low[tokens.bits & 0x7FFF] + high[tokens.bits >> 15]
    given = np.zeros(len(scores), bool)
    for i, spans in enumerate(found):
        if spans:
            given[tokens.bounds[i]:tokens.bounds[i + 1]] = given_tags(tokens.of(i), spans, character_starts(raws[i])) != OUTSIDE
    maybe = undecided(chain, scores, given)
    scores[given, OUTSIDE] -= 1e6
    for i in np.unique(np.searchsorted(tokens.bounds, np.flatnonzero(maybe), side="right") - 1).tolist():
        first, last = tokens.bounds[i:i + 2]
        places = character_starts(raws[i])
        starts, ends = (np.searchsorted(places, at[first:last]).tolist() for at in (tokens.starts, tokens.ends))
        found[i] = sorted(found[i] + _added(chain, scores[first:last], given[first:last], maybe[first:last], starts, ends),
                          key=lambda s: (s.start, s.kind))
    return found


def find_secrets(chain: Chain, text: str) -> list[Span]:
    """The spans of one text, as in ``secrets_of``."""
    return secrets_of(chain, [text])[0]


def _added(chain: Chain, scores: np.ndarray, given: np.ndarray, maybe: np.ndarray, starts: list[int], ends: list[int]) -> list[Span]:
    """Spans of one text that the chain tags and no pattern covers."""
    edges = np.flatnonzero(np.diff(maybe, prepend=False, append=False)).tolist()
    added: list[Span] = []
    for first, last in zip(edges[::2], edges[1::2], strict=True):
        for at, tag in enumerate(decode(chain, scores[first:last]), first):
            if given[at] or tag == OUTSIDE:
                continue
            if tag == INSIDE and added and added[-1].end == ends[at - 1]:
                added[-1] = added[-1]._replace(end=ends[at])
            else:
                added.append(Span(3, starts[at], ends[at], starts[at]))
    return added


def drawn_runs(counted: DataFrame, limit: int) -> list[tuple[list[int], float]]:
    """Runs with their weights: all, or ``limit`` drawn by a hash, the frequent ones more likely.

    A drawn run weighs its count, or the count at which it was sure to be drawn if
    that is higher, so that weights add up to the same total on average.
    """
    share = (F.xxhash64("run").bitwiseAND(F.lit((1 << 52) - 1)) + 1) / float(1 << 52)
    rows = counted.select("run", "n", (F.col("n") / share).alias("rank")).orderBy(F.desc("rank"), "run").limit(limit + 1).collect()
    least = rows[limit].rank if len(rows) > limit else 0.0
    return [(r.run, max(float(r.n), least)) for r in rows[:limit]]


def fit_secret_chain(documents: DataFrame, *, text: str = "text", limit: int = 20_000) -> Chain:
    """Train on all documents, as counts of equal runs.

    At most ``limit`` kinds of runs with a secret and as many without one are used.
    Counts are written to the session's shared folder.
    """
    folder = new_run_dir(documents.sparkSession, "secret-runs")
    count_runs(small_batches(documents).select(F.col(quoted(text)).alias("text"))).write.parquet(f"{folder}/runs.parquet")
    counted = documents.sparkSession.read.schema("run array<long>, n long").parquet(f"{folder}/runs.parquet")
    secret = F.array_max("run") >= 1 << len(FEATURES)
    return train_chain(drawn_runs(counted.where(secret), limit) + drawn_runs(counted.where(~secret), limit))


def tag_secrets(documents: DataFrame, chain: Chain, *, text: str = "text", mask: str | None = None) -> DataFrame:
    """Add ``secrets``: spans with ``kind``, ``first`` and ``last`` (code points, end exclusive) in each whole text.

    With ``mask``, the text column has it in place of every credential found; names
    such as ``password =`` stay. A column of that name is replaced. A null text has no
    secrets and stays null. Repeated rows are each tagged.
    """
    weights = tuple(chain)
    small_batches(documents)

    @F.arrow_udf("secrets array<struct<kind:string,first:long,last:long>>, masked string")
    def tagged(texts: pa.Array) -> pa.Array:
        model = Chain(*weights)
        found, masked = [], []
        contents = texts.to_pylist()
        every = (spans for part in slices(contents) for spans in secrets_of(model, part))
        for content, spans in zip(contents, every, strict=True):
            found.append([{"kind": KINDS[s.kind], "first": s.start, "last": s.end} for s in spans])
            if mask is not None:
                parts, at = [], 0
                for span in sorted(spans, key=lambda s: s.value):
                    if span.end > at:
                        parts += [content[at:span.value], mask] if span.value >= at else []
                        at = span.end
                masked.append(content if content is None else "".join(parts) + content[at:])
            else:
                masked.append(None)
        span = pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(span)), pa.array(masked, pa.string())], ["secrets", "masked"])

    if mask is None:
        return with_fields(documents, tagged(F.col(quoted(text))), ("secrets",))
    order = [c for c in documents.columns if c.lower() != "secrets"]
    rows = documents.select(F.struct("*").alias("row"), tagged(F.col(quoted(text))).alias("found"))
    return rows.select(*(F.col("found.masked").alias(c) if c == text else F.col("row")[c].alias(c) for c in order), "found.secrets")
