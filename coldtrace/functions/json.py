"""Strict JSON decoding and type-checked field access, on Spark's variant type.

A payload counts as JSON only when the whole text (surrounding white space
aside) is exactly one value per RFC 8259. ``try_parse_json`` alone accepts
trailing text after an object or array, so the payload is parsed inside an
array wrapper ``[p]``, which must hold exactly one element. The one case the
wrapper misses is trailing text that starts with ``]`` (it closes the wrapper
early); only payloads containing ``]`` get a second parse inside an object
wrapper ``{"k": p}``, which fails in exactly that case. Repeated keys are
allowed, the last value winning (session setting
``spark.sql.variant.allowDuplicateKeys``).

Field access never coerces: a quoted number is a string, ``1.5`` is not an
integer. Each accessor checks the variant's JSON type first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_json(payload: Column | str) -> Column:
    """The payload's JSON value as a variant, or null when it is not exactly one JSON value."""
    p = _col(payload)
    array_form = F.try_parse_json(F.concat(F.lit("["), p, F.lit("]")))
    one_value = F.coalesce(F.array_size(F.try_variant_get(array_form, "$", "array<variant>")) == 1, F.lit(False))
    object_form = F.try_parse_json(F.concat(F.lit('{"k":'), p, F.lit("}")))
    closes_early = F.when(F.instr(p, "]") > 0, object_form.isNull()).otherwise(F.lit(False))
    return F.when(one_value & ~closes_early, F.variant_get(array_form, "$[0]", "variant"))


def json_type(v: Column) -> Column:
    """JSON type name of a variant value ('STRING', 'BIGINT', 'DECIMAL(3,2)', 'OBJECT<...>', ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """A top-level field of a JSON object as a variant; null when missing or not an object."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def as_string(f: Column) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(json_type(f) == F.lit("STRING"), F.variant_get(f, "$", "string"))


def as_number(f: Column) -> Column:
    """The field as a double when it is any JSON number, else null."""
    t = json_type(f)
    numeric = t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(f, "$", "double"))


def as_integer(f: Column) -> Column:
    """The field as a long when it is a JSON integer within 64 bits, else null."""
    return F.when(json_type(f).isin(*_INTEGER_TYPES), F.try_variant_get(f, "$", "bigint"))


def as_boolean(f: Column) -> Column:
    """The field when it is a JSON boolean, else null."""
    return F.when(json_type(f) == F.lit("BOOLEAN"), F.variant_get(f, "$", "boolean"))
