"""Strict parsing of one JSON object per line.

Spark's JSON reader is lenient: it accepts single quotes and ``NaN``, expands an array into multiple
records and ignores trailing content after the first value. These expressions reject all such input.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}

# Randomly generated per process to avoid collisions with input data.
_SENTINEL = f"_{secrets.token_hex(8)}"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'

# Matches a number the parser would normalize, plus all text since the previous match.
# Numbers in key position are not matched, so they still fail to parse.
_NORMALIZABLE_NUMBER_PATTERN = (
    rf'\G((?:"{_STRING_BODY}"|[^"0-9-]++|(?:-(?!0))?[0-9]{{1,18}}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return ~line.rlike(r"[^ \t]")


def parse_line(line: Column, fields: list[str]) -> Column:
    """Parse a line once; select the result as a column and pass that column to ``extract_object``.

    The line is wrapped in an array with a sentinel as the second element, so the parser reaches
    the sentinel only if there is no trailing content. Numbers other than plain integers are
    parsed as sentinel-prefixed strings to preserve their original formatting.
    """
    element_schema = StructType(
        [StructField(name, StringType()) for name in [*fields, _SENTINEL]]
    )
    escaped_line = regexp_replace(
        line, _NORMALIZABLE_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"'
    )
    return from_json(
        concat(lit("["), escaped_line, lit(f',{{"{_SENTINEL}":""}}]')),
        ArrayType(element_schema),
        _STRICT_JSON_OPTIONS,
    )


def extract_object(parsed: Column, line: Column, fields: list[str]) -> Column:
    """Return the fields of a parsed line as a struct, or null if the line is not a valid JSON object.

    Keys are case-sensitive, and duplicate keys resolve to the last value. Strings are decoded;
    other values are returned as compact JSON with their original number formatting.
    """

    def extract_field(name: str) -> Column:
        value = get(parsed, 0)[name]
        unescaped = regexp_replace(value, f'^{_SENTINEL}|"{_SENTINEL}([^"]*)"', "$1")
        has_surrogate_escapes = value.contains("\\uD") & (
            parse_skeleton(line, f"`{name}` string")[name] != ""
        )
        restored = when(
            has_surrogate_escapes, _decode_surrogate_escapes(unescaped)
        ).when(value.contains(_SENTINEL), unescaped)
        return restored.otherwise(value).alias(name)

    is_valid = (
        (size(parsed) == 2)
        & get(parsed, 0).isNotNull()
        & get(parsed, 1)[_SENTINEL].isNotNull()
    )
    return when(is_valid, struct(*map(extract_field, fields)))


def skeleton(line: Column) -> Column:
    """Shrink a valid JSON line by emptying string values and truncating numbers, preserving their types."""
    key_or_string = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}"'
    short_integer = r"-?([0-9])[0-9]{0,17}+(?![0-9.eE])"
    float_literal = r"-?([0-9])[0-9]*+([.eE])[+-]?([0-9])[0-9eE+-]*+"
    long_integer = r"(-?[0-9]{19,20}+)[0-9]*+"
    return regexp_replace(
        line,
        f"{key_or_string}|{short_integer}|{float_literal}|{long_integer}",
        "$1$2$2$3$4$5$6$7",
    )


def parse_skeleton(line: Column, schema: str) -> Column:
    """Parse the ``skeleton`` of a valid line, which distinguishes ``2`` from ``"2"``.

    ``schema`` must be a struct or map of strings. Pass the parsed values to ``infer_json_type`` to get their types.
    """
    return from_json(skeleton(line), schema, _STRICT_JSON_OPTIONS)


def infer_json_type(skeleton_value: Column) -> Column:
    """Infer the type of a skeleton value: string, struct, array, boolean, bigint or double (null for null input)."""
    return (
        when(skeleton_value == "", "string")
        .when(skeleton_value.startswith("{"), "struct")
        .when(skeleton_value.startswith("["), "array")
        .when(skeleton_value.isin("true", "false"), "boolean")
        .when(
            skeleton_value.rlike(r"^-?\d+$")
            & skeleton_value.try_cast("long").isNotNull(),
            "bigint",
        )
        .when(skeleton_value.isNotNull(), "double")
    )


def _decode_surrogate_escapes(text: Column) -> Column:
    """Decode the escaped surrogate pairs that the parser emits in JSON text for characters above U+FFFF.

    The text is encoded as a JSON string with only the surrogate escapes left active, then parsed again.
    """
    quoted = regexp_replace(to_json(array(text)), r"(\\{4})|\\(\\uD[89A-F])", "$1$2")
    return from_json(quoted, "array<string>", _STRICT_JSON_OPTIONS)[0]
