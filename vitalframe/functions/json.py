"""JSON field access with exact JSON types, on top of Spark's VARIANT.

A document is parsed once into a variant; each field's JSON type comes from ``schema_of_variant`` so a
number written as text (``"85"``), a boolean and a real number stay distinguishable. All helpers are
built-in expressions and run inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_TYPES = ["FLOAT", "DOUBLE"]


def parse(doc: Column) -> Column:
    """Variant of a JSON text; null when the text is not valid JSON."""
    return F.try_parse_json(doc)


def path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def field(v: Column, key: str) -> Column:
    """Sub-variant at top-level ``key``; null when absent."""
    return F.try_variant_get(v, path(key), "variant")


def nested(v: Column, key: str) -> Column:
    """Sub-document at ``key`` for reading its own fields; null when absent or not an object."""
    sub = field(v, key)
    return F.when(is_object(F.schema_of_variant(sub)), sub)


def jtype(v: Column, key: str) -> Column:
    """JSON type of ``key``: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (JSON null), OBJECT<..>,
    ARRAY<..>; null when the key is absent."""
    return F.schema_of_variant(field(v, key))


def is_missing(t: Column) -> Column:
    """Absent or JSON null."""
    return t.isNull() | (t == "VOID")


def is_text(t: Column) -> Column:
    return F.coalesce(t == "STRING", F.lit(False))


def is_number(t: Column) -> Column:
    """A JSON number (booleans are not numbers)."""
    return F.coalesce(t.isin(*_INT_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL("), F.lit(False))


def is_integer(t: Column, doc: Column, key: str) -> Column:
    """A JSON number written without fraction or exponent.

    The variant drops trailing zeros (``4.0`` becomes an integral decimal), so the number's text as
    written is read from the document itself.
    """
    integral_type = t.isin(*_INT_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")
    written = F.get_json_object(doc, "$." + key)
    return F.coalesce(integral_type & ~written.rlike(r"[.eE]"), F.lit(False))


def is_object(t: Column) -> Column:
    return F.coalesce(t.startswith("OBJECT<") | (t == "OBJECT"), F.lit(False))


def text(v: Column, key: str) -> Column:
    """The string at ``key`` when it is a JSON string, else null."""
    return F.when(is_text(jtype(v, key)), F.try_variant_get(v, path(key), "string"))


def number(v: Column, key: str) -> Column:
    """The value at ``key`` as a double when it is a JSON number, else null."""
    return F.when(is_number(jtype(v, key)), F.try_variant_get(v, path(key), "double"))


def number_or_numeric_text(v: Column, key: str) -> Column:
    """A JSON number, or a JSON string that holds a number, as a double; else null."""
    t = jtype(v, key)
    as_text = F.trim(F.try_variant_get(v, path(key), "string")).try_cast("double")
    return F.when(is_number(t), F.try_variant_get(v, path(key), "double")).when(is_text(t), as_text)


def object_keys(v: Column, key: str) -> Column:
    """Keys of the object at ``key`` (null unless it is an object)."""
    sub = field(v, key)
    return F.when(is_object(F.schema_of_variant(sub)), F.map_keys(F.try_variant_get(sub, "$", "map<string,variant>")))


def numeric_entries(v: Column, key: str) -> Column:
    """Entries of the object at ``key`` whose values are JSON numbers, as map<string,double>.

    Empty map when the field is absent or not an object.
    """
    sub = field(v, key)
    m = F.try_variant_get(sub, "$", "map<string,variant>")
    kept = F.map_filter(m, lambda k, x: is_number(F.schema_of_variant(x)))
    as_double = F.transform_values(kept, lambda k, x: F.try_variant_get(x, "$", "double"))
    empty = F.create_map().cast("map<string,double>")
    return F.when(is_object(F.schema_of_variant(sub)), as_double).otherwise(empty)


def missing_keys(keys: Column, required: Sequence[str]) -> Column:
    """``required`` keys (in that order) absent from the ``keys`` array."""
    return F.filter(F.array(*[F.lit(k) for k in required]), lambda k: ~F.array_contains(keys, k))
