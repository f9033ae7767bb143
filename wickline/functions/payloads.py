"""Strict parsing and serialization of JSON message payloads.

By default, ``from_json`` accepts single quotes, ``NaN`` and trailing content, and it cannot
distinguish malformed JSON from a field type mismatch. Here a payload is valid only if it is
exactly one standard JSON object, and an invalid field does not affect the others.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wickline.functions import with_expressions

_CORRUPT_RECORD_COLUMN = "_corrupt_payload"
_STRICT_JSON_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                  'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}')"""
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_LITERAL = r"(-?\d[\d.eE+-]*+)"


@dataclass(frozen=True)
class FieldType:
    """A field's Spark type and whether quotes are required, forbidden or optional (``None``).

    Spark coerces any JSON value into a string field and reformats decimals in the process. The
    ``doubtful`` regex matches the start of strings that may result from such coercion.
    """

    spark_type: str
    quoted: bool | None
    doubtful: str | None = None


TEXT = FieldType("string", quoted=None, doubtful=r'-?\d+\.|[\[{"]|0\z')
STRING = FieldType("string", quoted=True, doubtful=r'[-\d\[{"]|true|false')
NUMBER = FieldType("double", quoted=False)
INTEGER = FieldType("bigint", quoted=False)


def with_payload(messages_df: DataFrame, fields: Mapping[str, FieldType]) -> DataFrame:
    """Parse ``msg_value`` into a ``payload`` struct, or null if it is not a single JSON object.

    A field with the wrong type is null, except that ``TEXT`` returns any value's JSON text. For
    duplicate keys, the last value is used. Regular messages are parsed once; only malformed or
    ambiguous ones take the slower, type-checked path.
    """
    json_col = "msg_value"
    parsed = _parse_json(
        json_col, {name: field_type.spark_type for name, field_type in fields.items()}
    )
    no_coercion_checks = (
        rf"(quick.{name} RLIKE r'\A(?:{field_type.doubtful})') IS NOT TRUE"
        for name, field_type in fields.items()
        if field_type.doubtful
    )
    use_fast_path = " AND ".join(
        [_is_fully_parsed("quick", json_col), *no_coercion_checks]
    )
    payload = f"IF({use_fast_path}, quick, IF({is_object(json_col)}, {_parse_with_type_checks(json_col, fields)}, NULL))"
    # The generator stops Catalyst from inlining the parse into every filter on the payload fields.
    return with_expressions(
        messages_df, payload=f"explode(transform(array({parsed}), quick -> {payload}))"
    )


def _parse_json(text: str, field_types: Mapping[str, str]) -> str:
    schema = ", ".join(
        f"{name} {spark_type}"
        for name, spark_type in {
            **field_types,
            _CORRUPT_RECORD_COLUMN: "string",
        }.items()
    )
    return f"from_json({text}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _tag_strings(text: str) -> str:
    """Prefix every key and string value with ``s`` so that strings can be told from other types."""
    return f"""regexp_replace({text}, r'{_STRING_LITERAL}', '"s$1"')"""


def _untag_json(text: str) -> str:
    """Strip the tag from JSON strings and unquote numbers, which are untagged."""
    return rf"""regexp_replace({text}, r'(")s((?:[^"\\]++|\\.)*+")|"([^"]*+)"', '$1$2$3')"""


def _parse_with_type_checks(text: str, fields: Mapping[str, FieldType]) -> str:
    """Parse a valid JSON object, casting each field only if its quoting matches its declared type.

    Strings are tagged and numbers are quoted before parsing, which preserves each value's JSON
    type and original formatting. Nested values lose only their whitespace.
    """
    literal_pattern = f"{_STRING_LITERAL}|{_NUMBER_LITERAL}"
    tagged_json = (
        f"""regexp_replace({_tag_strings(text)}, r'{literal_pattern}', '"$1$2"')"""
    )
    tagged_fields = _parse_json(tagged_json, {f"s{name}": "string" for name in fields})
    struct_args = []
    for name, field_type in fields.items():
        tagged_value = f"texts.s{name}"
        first_char = f"substr({tagged_value}, 1, 1)"
        raw_value = f"IF({first_char} = 's', substr({tagged_value}, 2), {_untag_json(tagged_value)})"
        value = f"try_cast({raw_value} AS {field_type.spark_type})"
        if field_type.quoted is not None:
            value = f"IF(({first_char} = 's') = {field_type.quoted}, {value}, NULL)"
        struct_args.append(f"'{name}', {value}")
    record = f"named_struct({', '.join(struct_args)}, '{_CORRUPT_RECORD_COLUMN}', string(NULL))"
    return _let_binding("texts", tagged_fields, record)


def is_object(text: str) -> str:
    """Check that the text is exactly one standard JSON object, ignoring surrounding whitespace."""
    return _let_binding("bare", _parse_json(text, {}), _is_fully_parsed("bare", text))


def _is_fully_parsed(parsed: str, text: str) -> str:
    """Check that parsing succeeded and the object has no trailing content."""
    before_brace = f"substring_index({text}, '}}', 1)"
    ends_at_first_brace = f"octet_length({before_brace}) + 1 = octet_length({text})"
    # Text with trailing content cannot parse as both a single array element and a single value.
    is_single_value = f"""json_array_length('[' || {text} || ']') <=> 1
        AND size(json_object_keys('{{"only":' || {text} || '}}')) <=> 1"""
    parse_succeeded = (
        f"{parsed} IS NOT NULL AND {parsed}.{_CORRUPT_RECORD_COLUMN} IS NULL"
    )
    return f"({parse_succeeded} AND ({ends_at_first_brace} OR {is_single_value}))"


def json_object(**fields: str) -> str:
    """Serialize the fields as a JSON object, preserving order and including nulls."""
    pairs = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"to_json(named_struct({pairs}), map('ignoreNullFields', 'false'))"


def object_shape(text: str) -> str:
    """Encode the type and name of each top-level field of a valid object as a short string."""
    entries = f"map_entries(from_json({_tag_strings(text)}, 'map<string, string>'))"
    return f"transform({entries}, field -> coalesce(substr(field.value, 1, 1), 'n') || field.key)"


def shape_fields(shape: str) -> str:
    """Decode an ``object_shape`` into structs of ``field_name`` and ``json_type``.

    For duplicate field names, the last occurrence is kept.
    """
    json_type = """CASE substr(field, 1, 1)
        WHEN 's' THEN 'string' WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        WHEN '[' THEN 'array' WHEN '{' THEN 'object' ELSE 'number' END"""
    field_struct = (
        f"struct(substr(field, 3) AS field_name, i AS place, {json_type} AS json_type)"
    )
    sorted_fields = f"sort_array(transform({shape}, (field, i) -> {field_struct}))"
    is_last = "NOT field.field_name <=> get(fields, i + 1).field_name"
    return _let_binding(
        "fields", sorted_fields, f"filter(fields, (field, i) -> {is_last})"
    )


def _let_binding(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
