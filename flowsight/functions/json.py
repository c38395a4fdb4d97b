"""JSON message expressions built on Spark's VARIANT type.

A message is parsed once into a VARIANT; fields are then looked up by their
unescaped names, so ``"Flow Bytes\\/s"`` and ``"Flow Bytes/s"`` are the same
key.  The JSON kind of a field (integer, number, string, null or absent) is
read from the variant, which a fixed-schema ``from_json`` cannot tell apart
(it would turn the string ``"12"`` and the number ``12`` into the same value).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsight.functions.numbers import decimal_text_to_double

# JSON kinds reported by :func:`json_kind`.
ABSENT, NULL, INTEGER, NUMBER, STRING, BOOLEAN, OBJECT, ARRAY = (
    "absent", "null", "integer", "number", "string", "boolean", "object", "array")

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


# A mark that no message can hold by design or by chance: drawn anew in every process.
_END = uuid.uuid4().hex


def enclosed_json(value: str) -> Column:
    """Message text as the first element of a parsed array that ends with a mark; null if invalid.

    The parser stops after the first complete value of a text, so text after it
    would go unnoticed; inside an array it makes the whole invalid.
    """
    return F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(f',"{_END}"]')))


def sole_value(enclosed: str) -> Column:
    """The VARIANT of a message, null unless its text is one complete JSON value."""
    alone = ((F.try_variant_get(F.col(enclosed), "$[1]", "string") == _END)
             & F.variant_get(F.col(enclosed), "$[2]", "variant").isNull())
    return F.when(alone, F.variant_get(F.col(enclosed), "$[0]", "variant"))


def is_json_object(value: Column | str, parsed: Column) -> Column:
    """True when the text parsed and is a JSON object (never null)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(parsed.isNotNull() & v.rlike(r"^\s*\{"), F.lit(False))


def field_path(name: str) -> str:
    """Variant path of a top-level field; works for names with spaces or '/'."""
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def field(parsed: Column, name: str) -> Column:
    """The variant value of a top-level field; SQL null when it is absent."""
    return F.variant_get(parsed, field_path(name), "variant")


def json_kind(parsed: Column, name: str) -> Column:
    """JSON kind of a field: absent, null, integer, number, string, boolean, object or array.

    Integers are whole numbers written without a fraction or exponent that fit
    in 64 bits; every other numeric token is a number.
    """
    t = F.schema_of_variant(field(parsed, name))
    return (
        F.when(t.isNull(), F.lit(ABSENT))
        .when(t == "VOID", F.lit(NULL))
        .when(t.isin(*_INTEGER_TYPES), F.lit(INTEGER))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit(NUMBER))
        .when(t == "STRING", F.lit(STRING))
        .when(t == "BOOLEAN", F.lit(BOOLEAN))
        .when(t.startswith("OBJECT"), F.lit(OBJECT))
        .when(t.startswith("ARRAY"), F.lit(ARRAY))
        .otherwise(F.lit(STRING))
    )


def is_numeric_kind(kind: Column) -> Column:
    return kind.isin(INTEGER, NUMBER)


def _is_numeric_type(type_name: Column) -> Column:
    return type_name.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | type_name.startswith("DECIMAL")


def json_number(parsed: Column, name: str, dtype: str = "double") -> Column:
    """The field as a number when it is a JSON number, else null (strings never count)."""
    return F.when(_is_numeric_type(F.schema_of_variant(field(parsed, name))),
                  F.try_variant_get(parsed, field_path(name), dtype))


def json_string(parsed: Column, name: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(json_kind(parsed, name) == STRING,
                  F.variant_get(parsed, field_path(name), "string"))


def json_integer(parsed: Column, name: str) -> Column:
    """The field as bigint when it is a JSON integer, else null."""
    return F.when(json_kind(parsed, name) == INTEGER,
                  F.variant_get(parsed, field_path(name), "bigint"))


def json_number_or_numeric_text(parsed: Column, name: str) -> Column:
    """A JSON number, or a JSON string holding decimal text, as double; else null."""
    kind = json_kind(parsed, name)
    return (
        F.when(is_numeric_kind(kind), F.try_variant_get(parsed, field_path(name), "double"))
        .when(kind == STRING, decimal_text_to_double(F.variant_get(parsed, field_path(name), "string")))
    )
