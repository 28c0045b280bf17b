"""Strictly typed JSON decoding and JSON encoding of rows.

Feed messages are flat JSON objects.  Decoding is strict: a key must match
exactly (case-sensitive), a text field takes only a JSON string, a numeric
field takes only a JSON number, and anything else (a missing key, a JSON
null, a number sent as text, an id sent as a number) decodes to null.  A value
that is not a JSON object decodes to all nulls.

Spark's ``from_json`` is lenient about types (it turns the number 12 into the
text "12" for a string field), so decoding goes through the VARIANT type:
``try_parse_json`` parses once, ``schema_of_variant`` tells the JSON type of
each field, and ``try_variant_get`` extracts it.  Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_object(text: Column) -> Column:
    """The parsed JSON value when ``text`` holds one JSON object and nothing else, else null.

    An object with a repeated key is not accepted either: it has no single value.
    """
    # The parser stops where its value ends, so text that closes the array itself would hide what follows.
    # Its own digest, which no text can hold, must come second.
    digest = F.sha2(text, 256)
    v = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    whole = F.try_variant_get(v, "$[1]", "string") == digest
    return F.when(text.rlike(r"^\s*\{") & whole, F.try_variant_get(v, "$[0]", "variant"))


def _path(name: str) -> str:
    # JSON path for one top-level key; keys here are plain identifiers.
    return f"$.{name}" if name.replace("_", "").isalnum() else "$['" + name.replace("'", "\\'") + "']"


def field_type(obj: Column, name: str) -> Column:
    """The JSON type of one key, as ``schema_of_variant`` names it."""
    return F.schema_of_variant(F.variant_get(obj, _path(name), "variant"))


def typed_field(obj: Column, name: str, dtype: str) -> Column:
    """One key of a parsed object, null unless its JSON type fits ``dtype``."""
    t = field_type(obj, name)
    if dtype == "string":
        ok = t == F.lit("STRING")
    elif dtype in ("double", "bigint", "long", "int"):
        ok = t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")
    else:
        raise ValueError(f"unsupported field type {dtype!r}")
    value = F.try_variant_get(obj, _path(name), dtype)
    return F.when(ok, value)


OBJECT = "__object"


def parsed_frame(df, keep, text: Column):
    """``keep`` columns and the parsed ``text`` as column ``OBJECT``.

    It passes through ``explode``, which filters on its fields can't be pushed
    below; otherwise each would repeat the parse.
    """
    return df.select(*keep, F.explode(F.array(parse_object(text))).alias(OBJECT))


def decode_frame(df, keep, text: Column, fields):
    """``keep`` columns plus typed ``fields`` decoded from JSON ``text``, parsing each value once."""
    keep = list(keep)
    return parsed_frame(df, keep, text).select(*keep, *[typed_field(F.col(OBJECT), n, t).alias(n) for n, t in fields])


def encode_row(columns) -> Column:
    """One JSON object per row, keyed by column name, null fields left out.

    Doubles are written in their shortest round-trip form, so decoding the
    text gives back exactly the same values.
    """
    return F.to_json(F.struct(*columns))
