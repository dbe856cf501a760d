"""Strict decoding of raw JSON messages into typed reading fields.

A message is one JSON object.  Each reading field takes the value of the key
with exactly its name (the last of repeated keys), and only when the JSON type
fits: ``time`` wants a string, ``interval``/``is_day``/``weathercode`` want
integers (``1.0`` does not count) and the measures want numbers (an integer is
fine; strings and booleans are not).  Bare ``NaN``, ``Infinity`` and
``-Infinity`` are numbers.

The payload is parsed once with ``from_json`` into a VARIANT, which keeps the
JSON type of every value, so the type rules are checked without a
second parse and without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow import schemas

PARSED = "_msg"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

# JSON white space, which may follow the closing brace of an object.
_JSON_SPACE = " \t\n\r"


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text (invalid sequences are not repaired)."""
    return value.cast("string")


def readable_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text for display and forwarding; invalid byte
    sequences become U+FFFD so downstream sinks always get valid text."""
    return F.make_valid_utf8(value.cast("string"))


def parse_elements(text: Column) -> Column:
    """Text that opens as an object, parsed as the first of two array elements.

    Anything before or after the object gives another number of elements or no
    array at all.
    """
    opens = F.ltrim(text, F.lit(_JSON_SPACE)).startswith(F.lit("{"))
    return F.when(opens, F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<variant>", _JSON_OPTIONS))


def only_object(elements: Column) -> Column:
    """The object when the text held exactly one, else NULL."""
    return F.when(F.size(elements) == 2, F.get(elements, F.lit(0)))


def parse_object(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON object, else NULL."""
    return only_object(parse_elements(text))


def is_unreadable(value: Column, text: Column) -> Column:
    """Checks that need no parse: payload NULL, invalid UTF-8, or text that
    does not end as an object (a closing brace, then only JSON white space)."""
    return (
        value.isNull()
        | ~F.coalesce(F.is_valid_utf8(text), F.lit(False))
        | ~F.coalesce(F.rtrim(text, F.lit(_JSON_SPACE)).endswith(F.lit("}")), F.lit(False))
    )


def field(message: Column, name: str) -> Column:
    """The value of a key of a parsed object, NULL when absent."""
    return F.try_variant_get(message, f"$.{name}", "variant")


def reading_values(message: Column) -> Column:
    """The reading fields and the location's ``lat`` and ``lon`` in one struct of
    VARIANTs, found in a single pass over the message; NULL when absent."""
    names = ", ".join(f"`{name}`: variant" for name in schemas.READING_FIELDS)
    return F.try_variant_get(message, "$", f"struct<{names}, location: struct<lat: variant, lon: variant>>")


def object_keys(message: Column) -> Column:
    """The distinct top-level keys of a parsed object, as written."""
    return F.map_keys(F.try_variant_get(message, "$", "map<string,variant>"))


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(_json_type(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def json_int(v: Column) -> Column:
    """The value when it is a JSON integer within INT range, else NULL."""
    return F.when(_json_type(v) == F.lit("BIGINT"), F.try_variant_get(v, "$", "int"))


def json_double(v: Column) -> Column:
    """The value when it is a JSON number (integer, decimal, exponent, NaN or
    infinity), else NULL."""
    non_numeric = _json_type(v).isin("STRING", "BOOLEAN")
    return F.when(~non_numeric, F.try_variant_get(v, "$", "double"))


def json_field(v: Column, name: str) -> Column:
    """A reading field decoded from its VARIANT value by the field's type rule."""
    if name in schemas.INT_FIELDS:
        return json_int(v)
    if name in schemas.DOUBLE_FIELDS:
        return json_double(v)
    return json_string(v)
