"""Column expressions that turn message bytes into typed payment fields.

Everything here is a built-in Spark expression, so parsing runs inside the
JVM with whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystream.schemas import EVENT_FIELDS

# Variant type names that hold a JSON integer or a JSON number.
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_KINDS = ("DOUBLE", "FLOAT")


def utf8_text(binary: Column) -> Column:
    """Bytes to UTF-8 text; invalid byte sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(binary.cast("string"))


def _typed_field(kind: Column, value: Column, data_type: T.DataType) -> Column:
    """Keep a variant field only when its JSON type matches the event type."""
    if isinstance(data_type, T.StringType):
        return F.when(kind == F.lit("STRING"), F.variant_get(value, "$", "string"))
    if isinstance(data_type, T.IntegerType):
        # Out-of-range integers fail the cast and become NULL.
        return F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(value, "$", "int"))
    if isinstance(data_type, T.DoubleType):
        is_number = kind.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | kind.startswith("DECIMAL")
        return F.when(is_number, F.try_variant_get(value, "$", "double"))
    raise TypeError(f"unsupported event field type {data_type}")


# Name of the field that marks the end of a payload while it is parsed.
_END = "paystream:end"
_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def raw_event(text: Column, strict: bool = True) -> Column:
    """First step of parsing: the ten fields as JSON values (variants).

    The parser stops after the first complete value and would accept any text
    behind it. The payload is therefore read as the first of two array items;
    only when nothing else stands between them does the second, an end mark,
    follow directly. The mark holds a hash of the whole text, so a payload
    cannot bring one of its own.

    Keep this in its own projection and call ``typed_event`` on the result in
    the next one, so the text is parsed once however many fields are read.
    """
    if not strict:
        return F.from_json(text, T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS]), _JSON_OPTIONS)
    fields = [*(T.StructField(n, T.VariantType(), True) for n, _ in EVENT_FIELDS), T.StructField(_END, T.LongType(), True)]
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    return F.from_json(marked, T.ArrayType(T.StructType(fields)), _JSON_OPTIONS)


def _event(raw: Column, text: Column) -> Column:
    """The payload's fields if the text is one whole JSON object, else NULL."""
    whole = (F.size(raw) == F.lit(2)) & (F.get(raw, F.lit(1))[_END] == F.xxhash64(text))
    return F.when(whole, F.get(raw, F.lit(0)))


def typed_event(raw: Column, text: Column, strict: bool = True) -> list[Column]:
    """Second step: the ten typed event columns from ``raw_event`` of ``text``.

    A field that is absent, JSON null or of another JSON type (a quoted amount,
    a numeric card id) is NULL. Text that is not one JSON object gives NULLs.
    Extra fields are ignored and strings are kept exactly as sent.

    ``strict=False`` trusts the typed parser, which is faster but renders a
    non-string token in a string field as its JSON text.
    """
    if not strict:
        return [raw[n].alias(n) for n, _ in EVENT_FIELDS]
    event = _event(raw, text)
    return [
        _typed_field(F.schema_of_variant(event[n]), event[n], data_type).alias(n) for n, data_type in EVENT_FIELDS
    ]


def text_field(raw: Column, text: Column, name: str) -> Column:
    """A field that was sent as a JSON string, whatever its type should be; otherwise NULL."""
    value = _event(raw, text)[name]
    return _typed_field(F.schema_of_variant(value), value, T.StringType())


# A payload timestamp must be an ISO-8601 date-time with a zone: Z or +HH:MM / -HH:MM.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def iso_instant(text: Column) -> Column:
    """ISO-8601 text with an explicit zone to a timestamp; anything else is NULL."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp (floor)."""
    return F.unix_timestamp(ts)


def json_object_keys(text: Column) -> Column:
    """Top-level field names of a JSON object, NULL when the text is not an object."""
    return F.json_object_keys(text)
