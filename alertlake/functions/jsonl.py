"""JSON expressions for feed records: strict kind checks and typed fields.

A line is parsed once into a VARIANT. Kind checks read the variant's own
type, so a quoted integer or a number in a text field is caught, which a
schema-driven ``from_json`` would silently coerce.
"""

from . import quote
from ..config import FEED_FIELDS, INTEGER_FIELDS, STRING_FIELDS

_INTEGER_KINDS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"


def parse(x: str) -> str:
    """VARIANT of JSON text, NULL when the text is not exactly one JSON value.

    The parser ignores what follows a value. Inside an array, such a rest
    breaks the array or changes its length.
    """
    return only_value(followed(x))


def followed(x: str) -> str:
    """VARIANT array of a JSON text's value and what follows it, ended by a zero."""
    return f"try_parse_json(concat('[', {x}, ',0]'))"


def only_value(pair: str) -> str:
    """The value of a :func:`followed` text, NULL when something follows it."""
    whole = f"variant_get({pair}, '$[1]') IS NOT NULL AND variant_get({pair}, '$[2]') IS NULL"
    return f"CASE WHEN {whole} THEN variant_get({pair}, '$[0]') END"


def is_object(v: str) -> str:
    return f"coalesce(startswith(schema_of_variant({v}), 'OBJECT'), false)"


def is_array(v: str) -> str:
    return f"coalesce(startswith(schema_of_variant({v}), 'ARRAY'), false)"


def field(v: str, name: str) -> str:
    return f"variant_get({v}, {quote('$.' + name)})"


def field_ok(v: str, name: str) -> str:
    """True when the field is missing, JSON null, or of its declared kind."""
    f = field(v, name)
    kind = f"schema_of_variant({f}) IN {_INTEGER_KINDS}" if name in INTEGER_FIELDS \
        else f"schema_of_variant({f}) = 'STRING'"
    return f"({f} IS NULL OR is_variant_null({f}) OR {kind})"


def field_value(v: str, name: str) -> str:
    """Typed value of a field, NULL when missing, null or of the wrong kind."""
    f = field(v, name)
    t = "BIGINT" if name in INTEGER_FIELDS else "STRING"
    return f"CASE WHEN {field_ok(v, name)} THEN try_variant_get({v}, {quote('$.' + name)}, '{t}') END"


def record_ok(v: str) -> str:
    """True when ``v`` is an object whose eight known fields all have the right kind."""
    return "(" + " AND ".join([is_object(v)] + [field_ok(v, n) for n in FEED_FIELDS]) + ")"


def record(v: str) -> str:
    """The eight known fields of an object as a struct of VARIANTs, NULL when ``v`` is no object."""
    return f"try_variant_get({v}, '$', 'STRUCT<{', '.join(f'{n}: VARIANT' for n in FEED_FIELDS)}>')"


def kind_ok(kind: str, name: str) -> str:
    """True when ``kind``, the ``schema_of_variant`` of a field, is its declared kind, null or missing."""
    kinds = _INTEGER_KINDS if name in INTEGER_FIELDS else "('STRING')"
    return f"({kind} IS NULL OR {kind} = 'VOID' OR {kind} IN {kinds})"


def extra_keys(line: str) -> str:
    """Top-level keys outside the eight known fields, each once, sorted by code point."""
    known = ", ".join(quote(n) for n in FEED_FIELDS)
    return f"array_sort(array_distinct(array_except(json_object_keys({line}), array({known}))))"


def encode_record(cols: list[str] | tuple[str, ...] = FEED_FIELDS) -> str:
    """One JSON object of the given columns, nulls kept."""
    return f"to_json(struct({', '.join(cols)}), map('ignoreNullFields', 'false'))"


__all__ = ["parse", "followed", "only_value", "is_object", "is_array", "field_ok", "field_value", "record_ok",
           "record", "kind_ok", "extra_keys", "encode_record", "STRING_FIELDS", "INTEGER_FIELDS"]
