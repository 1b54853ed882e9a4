"""Typed access to JSON text without trusting a declared schema.

A declared schema (``from_json``) turns a JSON number into text when the field
is a string and cannot tell ``"7"`` from ``7``. Records that must hold exact
JSON types are parsed into ``VARIANT`` and every field's JSON type is checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD = "url variant, owner variant, readme variant, stars variant"


def is_one_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value; a parser by itself ignores what follows the first one."""
    digest = F.md5(text)
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "array<string>")
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, 1) == digest), F.lit(False))


def parse_record(text: Column) -> Column:
    """A JSON object's url, owner, readme and stars as VARIANT fields; null when the text isn't just one object.

    Of a repeated key the last value counts. Texts of any length are read.
    """
    return F.when(F.regexp_like(text, F.lit(r"^\s*\{")) & is_one_value(text), F.from_json(text, RECORD))


def array_objects(text: Column) -> Column:
    """The JSON text of each object in a JSON array, null for its other elements; null when the text isn't just one array.

    In an array with repeated keys, a string that spells an object passes for one.
    """
    # As strings, elements keep repeated keys; only as variants can a string be told from the object that it spells.
    values = F.coalesce(F.from_json(text, "array<variant>"), F.from_json(F.lit("[]"), "array<variant>"))
    elements = F.arrays_zip(F.from_json(text, "array<string>").alias("text"), values.alias("value"))
    spelt = lambda x: F.coalesce(json_type(x["value"]) == "STRING", F.lit(False))
    objects = F.transform(elements, lambda x: F.when(F.startswith(x["text"], F.lit("{")) & ~spelt(x), x["text"]))
    return F.when(F.json_array_length(text).isNotNull() & is_one_value(text), objects)


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value (``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``...)."""
    return F.schema_of_variant(v)


def as_string(f: Column) -> Column:
    return F.when(json_type(f) == "STRING", F.variant_get(f, "$", "string"))


def as_int32(f: Column) -> Column:
    """The value when it is a JSON integer within 32 bits, else null: no quoted number, fraction (even 5.0) or exponent."""
    return F.when(json_type(f) == "BIGINT", F.try_variant_get(f, "$", "int"))


def as_int64(f: Column) -> Column:
    return F.when(json_type(f) == "BIGINT", F.variant_get(f, "$", "bigint"))


def object_keys(text: Column) -> Column:
    """Distinct top-level keys of a JSON object, sorted by code point."""
    return F.array_sort(F.array_distinct(F.json_object_keys(text)))
