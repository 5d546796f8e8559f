"""Property tests with generated inputs: strict JSON decoding and positional staging lines."""

from __future__ import annotations

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from coldtrace.schemas import MESSAGES, STAGING_LINES
from coldtrace.sources.messages import parse_messages
from coldtrace.sources.staging import parse_staging_lines

_json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10 ** 20, 10 ** 20)
    | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=8),
    lambda children: st.lists(children, max_size=4) | st.dictionaries(st.text(max_size=5), children, max_size=4),
    max_leaves=12)

# Made-up payload texts: JSON values, some cut short or with extra characters around them.
_payloads = st.one_of(
    _json_values.map(json.dumps),
    st.tuples(_json_values.map(json.dumps), st.sampled_from(["", " ", "}", "]", "x", ",1", "]]", "\n"]),
              st.sampled_from(["", " ", "\t"])).map(lambda t: t[2] + t[0] + t[1]),
    _json_values.map(json.dumps).map(lambda s: s[: max(0, len(s) - 1)]),
    st.text(max_size=12),
)


def _strict(text: str) -> bool:
    def reject(constant):
        raise ValueError(constant)
    try:
        json.loads(text, parse_constant=reject)
        return True
    except ValueError:
        return False


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_payloads, min_size=1, max_size=40))
def test_strict_json_agrees_with_python(spark, payloads):
    df = spark.createDataFrame([("t", p, None) for p in payloads], MESSAGES)
    got = sorted((r["payload"], r["is_object"]) for r in parse_messages(df).collect())
    want = sorted((p, isinstance(json.loads(p), dict)) for p in payloads if _strict(p))
    assert got == want


_fields = st.one_of(st.sampled_from(["", "NaN", "truck_01", "true", "24", "-3.5", "1e3", "12ab", "2026-11-01T00:00:00Z"]),
                    st.integers(-10 ** 12, 10 ** 12).map(str),
                    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr))
# Made-up staged lines, including torn lines and lines with extra fields.
_lines = st.lists(_fields, min_size=0, max_size=13).map(",".join)


def _bind(line: str):
    parts = line.split(",")
    kinds = ["s", "d", "d", "s", "s", "s", "d", "d", "i", "s"]
    out, bad = [], False
    for i, kind in enumerate(kinds):
        raw = parts[i] if i < len(parts) else None
        if raw in (None, ""):
            out.append(None)
            continue
        if kind == "s":
            out.append(raw)
        elif kind == "i":
            try:
                value = int(raw) if raw.lstrip("+-").isdigit() else None
            except ValueError:
                value = None
            if value is not None and not -2 ** 63 <= value < 2 ** 63:
                value = None
            out.append(value)
            bad |= value is None
        else:
            try:
                value = float(raw)
            except ValueError:
                value = None
            out.append(value)
            bad |= value is None
    bad |= len(parts) != 10
    return out, (line if bad else None)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_lines, min_size=1, max_size=30))
def test_positional_binding_agrees_with_a_plain_split(spark, lines):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], STAGING_LINES)
    got = {r["line_no"]: r for r in parse_staging_lines(df, with_corrupt_record=True, keep=["line_no"]).collect()}
    for i, line in enumerate(lines):
        if line == "":
            assert i not in got
            continue
        values, corrupt = _bind(line)
        row = got[i]
        assert row["corrupt_record"] == corrupt
        for name, want in zip(["device_id", "temp_c", "humidity", "ml_shock_prediction", "ml_road_surface",
                               "ml_spoilage_risk", "latitude", "longitude", "timestamp", "ingested_at"], values):
            have = row[name]
            if isinstance(want, float) and isinstance(have, float):
                assert (math.isnan(want) and math.isnan(have)) or have == want
            else:
                assert have == want, (name, line)
