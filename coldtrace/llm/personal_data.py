"""Personal data in texts: four patterns, and a character-level network for what they do not describe.

Mail addresses, network addresses, payment cards and telephone numbers have patterns. A
bidirectional LSTM reads the characters around each place, and a conditional random field over its
scores tags them as the beginning of personal data, inside or outside it. It is trained on stretches
of the corpus, labelled by the patterns and by made-up values set into them, some of
them in forms that no pattern has, such as a number without its country code.

Texts are read in overlapping windows of one size, many side by side. Each window is decoded by
itself; where two overlap, a character keeps the tag of the window that sees more around it, and
runs of tags are then joined over the whole text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.text import quoted, small_batches, with_fields

KINDS = ("email", "ip", "card", "phone", "personal")  # the last is what the network adds
UNITS = 8  # of the network, in each direction
CORE, MARGIN = 240, 16  # characters that a window decides on, and those that it sees on each side
SIDE_BY_SIDE = 1_024  # windows
STRETCH = 96  # characters of a training example
OUTSIDE, BEGIN, INSIDE = range(3)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGITS = str.maketrans("", "", " ().+-")

# A number for each kind of character: 0 beyond the text, letters a-z apart, capitals, digits and marks.
_MARKS = "@.+-_:;,/()[]{}<>=\"'#%&*!?|\\~^$`"
SYMBOLS = 33 + len(_MARKS)
_SYMBOL = np.full(129, 1, np.uint8)  # 1: not ASCII, and whatever has no number of its own
for _c in range(128):
    _s = chr(_c)
    _SYMBOL[_c] = 2 if _s.isdigit() else 3 if _s.isupper() else 4 + _c - 97 if _s.islower() else 30 if _s == " " else 31 if _s in "\t\n\v\f\r" else 1
for _i, _s in enumerate(_MARKS):
    _SYMBOL[ord(_s)] = 32 + _i


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _matches(text: str) -> Iterator[tuple[Span, bool]]:
    """Leftmost, non-overlapping matches of each pattern, and whether their numbers are right."""
    free, at = 0, text.find("@")
    while at >= 0:  # the longest name before each @, without trying all places where one could begin
        start = free + len(text[free:at].rstrip(_LOCAL))
        host = _DOMAIN.match(text, at + 1) if start < at else None
        free = host.end() if host else at + 1
        if host:
            yield Span(0, start, free), True
        at = text.find("@", free)
    for m in _IP.finditer(text):
        yield Span(1, *m.span()), all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))
    for m in _CARD.finditer(text):
        digits = m[0].translate(_NO_DIGITS) if 12 <= m.end() - m.start() <= 37 else ""
        if 12 <= len(digits) <= 19:
            yield Span(2, *m.span()), passes_luhn(digits)
    if "+" in text:
        for m in _PHONE.finditer(text):
            yield Span(3, *m.span()), 9 <= len(m[0].translate(_NO_DIGITS)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by place and kind."""
    return sorted((span for span, right in _matches(text) if right), key=lambda s: (s.start, s.kind))


def symbols(text: str) -> np.ndarray:
    return _SYMBOL[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


class Direction(NamedTuple):
    """An LSTM read one way: what each symbol and each unit adds to the gates, and what units add to the tags.

    A unit forgets as much as it takes in, so it has two gates. Gates and states are
    squashed by ``x / (1 + |x|)``, which takes a quarter of the time of ``tanh``.
    """

    symbols: np.ndarray  # for each symbol, in this order: input gates, output gates, candidates
    units: np.ndarray
    tags: np.ndarray


class Network(NamedTuple):
    ahead: Direction
    behind: Direction
    base: np.ndarray  # of each tag
    moves: np.ndarray  # from tag to tag


_FORBIDDEN = np.array([[0, 0, -1e4], [0, 0, 0], [0, 0, 0]])  # nothing is inside before it begins


def _squashed(x: np.ndarray) -> np.ndarray:
    size = np.abs(x)
    size += 1
    return np.divide(x, size, out=size)


# Arrays have windows side by side in their last dimension, so that every step works on long rows.


def read(way: Direction, codes: np.ndarray, scores: np.ndarray, keep: list | None = None) -> None:
    """Add to the tag scores (place, tag, window) what the units say after each row of ``codes``; ``keep`` gets all states."""
    units = way.units.shape[1]
    h = c = np.zeros((units, codes.shape[1]), way.units.dtype)
    for t, seen in enumerate(codes.astype(np.intp)):
        felt = np.take(way.symbols, seen, axis=1)
        felt += way.units @ h
        squashed = _squashed(felt)
        gates = squashed[:2 * units] * 0.5
        gates += 0.5
        before, state = h, c
        c = squashed[2 * units:] - state
        c *= gates[:units]
        c += state
        out = _squashed(c)
        h = gates[units:] * out
        scores[t] += way.tags @ h
        if keep is not None:
            keep.append((squashed, gates, before, state, out, h))


def tag_scores(network: Network, codes: np.ndarray) -> np.ndarray:
    """Scores by place, tag and window, from symbols by place and window."""
    scores = np.empty((len(codes), 3, codes.shape[1]), network.base.dtype)
    scores[:] = network.base[:, None]
    read(network.ahead, codes, scores)
    read(network.behind, codes[::-1], scores[::-1])
    return scores


def best_tags(moves: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The most likely tags of each window (place, window), outside before it."""
    length, _, n = scores.shape
    back = np.empty((length, 3, n), np.uint8)
    best = moves[OUTSIDE][:, None] + scores[0]
    for t in range(1, length):
        following = np.empty_like(best)
        for k in range(3):
            one, two, three = best + moves[:, k, None]
            top = np.maximum(one, two)
            np.maximum((three > top).view(np.uint8) << 1, two > one, out=back[t, k])
            np.maximum(top, three, out=following[k])
        best = following + scores[t]
    tags = np.empty((length, n), np.uint8)
    tags[-1] = np.argmax(best, axis=0)
    every = np.arange(n)
    for t in range(length - 1, 0, -1):
        tags[t - 1] = back[t, tags[t], every]
    return tags


def window_tags(network: Network, codes: np.ndarray) -> np.ndarray:
    """The tags of all windows. Those where every tag but outside loses, even with the best moves around it, need no decoding."""
    scores = tag_scores(network, codes)
    moves = network.moves - network.moves[OUTSIDE, OUTSIDE]
    open_ = (np.maximum(scores[:, BEGIN], scores[:, INSIDE]) - scores[:, OUTSIDE]).max(axis=0) + 2 * max(moves.max(), 0) >= 0
    tags = np.zeros(codes.shape, np.uint8)
    tags[:, open_] = best_tags(network.moves, scores[:, :, open_])
    return tags


def text_tags(network: Network, texts: list[str]) -> Iterator[np.ndarray]:
    """The tags of each text's characters, from overlapping windows."""
    length = CORE + 2 * MARGIN
    held, firsts, sizes, size = [], [], [], 0
    for text in texts:
        windows = -(-len(text) // CORE)
        padded = np.zeros(windows * CORE + 2 * MARGIN, np.uint8)
        padded[MARGIN:MARGIN + len(text)] = symbols(text)
        firsts.append(size + np.arange(windows) * CORE)
        sizes.append(len(text))
        held.append(padded)
        size += len(padded)
    joined, starts = np.concatenate(held), np.concatenate(firsts)
    tags = np.empty((len(starts), CORE), np.uint8)
    for at in range(0, len(starts), SIDE_BY_SIDE):
        codes = joined[starts[at:at + SIDE_BY_SIDE] + np.arange(length)[:, None]]
        tags[at:at + SIDE_BY_SIDE] = window_tags(network, codes)[MARGIN:-MARGIN].T
    flat, at = tags.reshape(-1), 0
    for n in sizes:
        yield flat[at:at + n]
        at += -(-n // CORE) * CORE


def tagged_spans(tags: np.ndarray) -> list[Span]:
    """Runs of tags: each begins at a ``BEGIN``, or where there was nothing before."""
    inside = tags != OUTSIDE
    starts = np.flatnonzero(inside & ((tags == BEGIN) | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & np.append((tags[1:] != INSIDE), True)) + 1
    return [Span(4, a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def personal_spans(network: Network, texts: list[str]) -> list[list[Span]]:
    """For each text, the spans of the patterns and those of the network that touch none of them, by place and kind."""
    found = []
    for text, tags in zip(texts, text_tags(network, texts) if texts else (), strict=True):
        spans = pattern_spans(text)
        if tags.any():
            taken = np.zeros(len(text), bool)
            for span in spans:
                taken[span.start:span.end] = True
            spans = sorted(spans + [s for s in tagged_spans(tags) if not taken[s.start:s.end].any()], key=lambda s: (s.start, s.kind))
        found.append(spans)
    return found


# Training


def _digits(draw: random.Random, shape: str) -> str:
    return "".join(draw.choice("0123456789") if c == "0" else c for c in shape)


def made_up(draw: random.Random) -> tuple[str, bool]:
    """An invented value to set into a text, and whether it is personal data."""
    word = lambda a, b: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(a, b)))
    host = f"{word(3, 9)}{draw.choice(('', '', '2', '.' + word(2, 6)))}.{draw.choice(('com', 'org', 'net', 'de', 'fr', 'es'))}"
    name = draw.choice((word(2, 8), f"{word(2, 7)}{draw.choice('._-')}{word(2, 8)}", _digits(draw, "00"), f"{word(2, 7)}{_digits(draw, '00')}"))
    card = _digits(draw, "000000000000000")
    card += next(d for d in "0123456789" if passes_luhn(card + d))
    number = draw.choice(("+0 (000) 000-0000", "+00 000 0000000", "+00 00 00 00 00 00", "+000000000000", "(000) 000-0000", "000-000-0000", "0000 000 0000", "(0000) 000000"))
    personal = (
        f"{name}@{host}", f"{name}@{host}", ".".join(str(draw.randrange(256)) for _ in range(4)),
        card if draw.random() < 0.6 else draw.choice(" -").join(card[i:i + 4] for i in range(0, 16, 4)), _digits(draw, number), _digits(draw, number),
        f"{name} {draw.choice(('at', '(at)', '[at]'))} {host.replace('.', draw.choice((' dot ', ' [dot] ', '.')))}", _digits(draw, "000-00-0000"))
    others = (
        _digits(draw, "0000"), _digits(draw, "0,000.00"), _digits(draw, "0000-00-00"), _digits(draw, "00.00.0000"), _digits(draw, "0.0.0"), _digits(draw, "00:00:00"),
        _digits(draw, "000000"), "".join(draw.choices("0123456789abcdef", k=draw.choice((16, 32, 40)))), f"https://{host}/{word(2, 8)}", f"#{_digits(draw, '0000')}",
        " ".join([word(2, 10)] * 20), " ".join([word(2, 10)] * 20), f"@{word(4, 9)}", f"{word(2, 5)} | {word(2, 5)} | {_digits(draw, '00')}", "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=draw.randint(8, 24))))
    return (draw.choice(personal), True) if draw.random() < 0.6 else (draw.choice(others), False)


def labelled(stretch: str, draw: random.Random) -> tuple[np.ndarray, np.ndarray] | None:
    """Symbols and tags of a stretch of text, with a made-up value in it half the time; none if a number in it may be personal or not."""
    stretch = stretch[:draw.choice((STRETCH, draw.randint(1, STRETCH)))]
    added = None
    if draw.random() < 0.5:
        value, personal = made_up(draw)
        at = stretch.rfind(" ", 0, draw.randrange(max(1, min(len(stretch), STRETCH - len(value))))) + 1
        stretch = f"{stretch[:at]}{value}{draw.choice((' ', ' ', '. ', ', '))}{stretch[at:]}"[:STRETCH]
        added = Span(4, at, min(STRETCH, at + len(value))) if personal else None
    matches = list(_matches(stretch))
    if any(not right for _, right in matches):
        return None
    tags = np.zeros(STRETCH, np.uint8)
    for span in [s for s, _ in matches if not (added and s.start < added.end and added.start < s.end)] + ([added] if added else []):
        tags[span.start:span.end] = INSIDE
        tags[span.start] = BEGIN
    codes = np.zeros(STRETCH, np.uint8)
    codes[:len(stretch)] = symbols(stretch)
    ahead = draw.choice((0, STRETCH - len(stretch)))  # so that texts are seen to begin and to end
    return np.roll(codes, ahead), np.roll(tags, ahead)


def _read_back(way: Direction, codes: np.ndarray, kept: list, slope: np.ndarray) -> Direction:
    """Gradients of one direction from those of the tag scores."""
    units, n = way.units.shape[1], codes.shape[1]
    after = np.empty((3 * units, len(codes), n))
    of_units, of_tags = np.zeros_like(way.units), np.zeros_like(way.tags)
    dh, dc = np.zeros((units, n)), np.zeros((units, n))
    for t in range(len(codes) - 1, -1, -1):
        squashed, gates, before, state, out, h = kept[t]
        of_tags += slope[t] @ h.T
        dh = dh + way.tags.T @ slope[t]
        dc = dc + dh * gates[units:] * (1 - np.abs(out)) ** 2
        change = np.concatenate([dc * (squashed[2 * units:] - state) / 2, dh * out / 2, dc * gates[:units]]) * (1 - np.abs(squashed)) ** 2
        after[:, t] = change
        of_units += change @ before.T
        dh, dc = way.units.T @ change, dc * (1 - gates[:units])
    seen = codes.reshape(-1)
    return Direction(np.stack([np.bincount(seen, row, SYMBOLS) for row in after.reshape(3 * units, -1)]), of_units, of_tags)


def slopes(network: Network, codes: np.ndarray, tags: np.ndarray) -> tuple[float, Network]:
    """Mean log likelihood of the tags (place, example) given the symbols, and its gradient."""
    length, n = codes.shape
    kept: tuple[list, list] = ([], [])
    scores = np.zeros((length, 3, n)) + network.base[:, None]
    read(network.ahead, codes, scores, kept[0])
    read(network.behind, codes[::-1], scores[::-1], kept[1])
    eye = np.eye(3)
    moves = np.exp(network.moves)
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    ahead, scale = np.empty_like(scores), np.empty((length, n))
    first = now = np.broadcast_to(eye[:, OUTSIDE, None], (3, n))
    for t in range(length):
        now = (moves.T @ now) * weights[t]
        scale[t] = now.sum(axis=0)
        ahead[t] = now = now / scale[t]
    given = eye[tags].transpose(0, 2, 1)
    earlier = np.concatenate([np.full((1, n), OUTSIDE), tags[:-1]])
    pairs = np.bincount((earlier * 3 + tags).reshape(-1), minlength=9).reshape(3, 3).astype(float)
    likelihood = (scores * given).sum() + (pairs * network.moves).sum() - np.log(scale).sum() - scores.max(axis=1).sum()
    slope, behind = np.empty_like(scores), np.ones((3, n))
    for t in range(length - 1, -1, -1):
        slope[t] = given[t] - ahead[t] * behind
        pulled = weights[t] * behind / scale[t]
        pairs -= moves * ((ahead[t - 1] if t else first) @ pulled.T)
        behind = moves @ pulled
    slope /= n
    return likelihood / n, Network(_read_back(network.ahead, codes, kept[0], slope), _read_back(network.behind, codes[::-1], kept[1], slope[::-1]),
                                   slope.sum(axis=(0, 2)), pairs / n)


def _arrays(network: Network) -> list[np.ndarray]:
    return [*network.ahead, *network.behind, network.base, network.moves]


def _network(arrays: list[np.ndarray]) -> Network:
    return Network(Direction(*arrays[:3]), Direction(*arrays[3:6]), *arrays[6:])


def first_network(draw: np.random.Generator) -> Network:
    way = lambda: [draw.normal(0, 0.5, (3 * UNITS, SYMBOLS)), draw.normal(0, 0.4, (3 * UNITS, UNITS)), draw.normal(0, 0.4, (3, UNITS))]
    return _network([*way(), *way(), np.array([2.0, -1.0, 0.0]), _FORBIDDEN.copy()])


def train_network(stretches: list[str], *, steps: int = 500, batch: int = 64, rate: float = 0.02, seed: int = 3) -> Network:
    """Gradient ascent (Adam) over the stretches, each labelled anew whenever it is used."""
    draw, chance = random.Random(seed), np.random.default_rng(seed)
    weights = _arrays(first_network(chance))
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    stretches = stretches or [""]
    for step in range(1, steps + 1):
        examples = [e for e in (labelled(draw.choice(stretches), draw) for _ in range(batch)) if e]
        if not examples:
            continue
        codes, tags = (np.array(part).T for part in zip(*examples, strict=True))
        _, slope = slopes(_network(weights), codes, tags)
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, m, s, g in zip(weights, mean, square, _arrays(slope), strict=True):
            g = np.clip(g, -5, 5)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w += now * m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    weights[-1][OUTSIDE, INSIDE] = -1e4
    return _network([w.astype(np.float32) for w in weights])


def fit_personal_data(documents: DataFrame, *, text: str = "text", limit: int = 8_000) -> Network:
    """Train on at most ``limit`` stretches of 96 characters, drawn by a hash over all documents.

    Every text offers one stretch from anywhere and those around its first @, + and
    number; equal stretches count once. Without texts, made-up values alone are learned.
    """
    content = F.col("text")
    anywhere = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - STRETCH, F.lit(1))).cast("int") + 1
    before = lambda place: F.when(place > 0, F.greatest(place - F.pmod(F.xxhash64("text"), F.lit(STRETCH - 30)).cast("int"), F.lit(1)))
    places = F.array(anywhere, *(before(F.instr(content, sign)) for sign in "@+"), before(F.regexp_instr("text", F.lit("[0-9]{2}"))))
    cut = documents.select(F.col(quoted(text)).alias("text")).where("text <> ''").select(F.explode(F.transform(
        F.filter(places, lambda p: p.isNotNull()), lambda p: F.substring(content, p, F.lit(STRETCH)))).alias("part"))
    drawn = cut.distinct().orderBy(F.xxhash64("part"), "part").limit(limit)
    return train_network([r.part for r in drawn.collect()])


def tag_personal_data(documents: DataFrame, network: Network, *, text: str = "text") -> DataFrame:
    """Add ``personal``: spans with ``kind``, ``first`` and ``last`` (code points, end exclusive) in each whole text.

    A column of that name is replaced. Null and empty texts have no spans; repeated rows are each tagged.
    """
    weights = _arrays(network)

    def tagged(texts: pa.Array) -> pa.Array:
        found = personal_spans(_network(weights), [t or "" for t in texts.to_pylist()])
        return pa.array([[{"kind": KINDS[s.kind], "first": s.start, "last": s.end} for s in spans] for spans in found],
                        pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())])))

    spans = F.arrow_udf(tagged, "array<struct<kind:string,first:long,last:long>>")(F.col(quoted(text)))
    return with_fields(small_batches(documents), F.struct(spans.alias("personal")), ("personal",))
