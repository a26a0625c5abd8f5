"""Strict parsing of JSON from external sources.

Spark's parsers have behaviors that are unsuitable for an audit trail: they ignore text after the
first value, coerce the number 13 to the string "13", and (for variants) reject duplicate keys.
These helpers wrap `from_json` to avoid all three.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    json_array_length,
    lit,
    regexp_replace,
    substr,
    when,
)

from tallyglass.functions import ColumnOrName, to_column

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "_"


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one valid JSON value of any type.

    The text must parse both as an object field's value and as an array element. No input with
    trailing content can pass both checks.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(lit(prefix), to_column(text), lit(suffix))
        return from_json(wrapped, "corrupt string", _STRICT_JSON_OPTIONS)[
            "corrupt"
        ].isNull()

    return parses_when_wrapped('{"value":', "}") & parses_when_wrapped(
        '{"value":[', "]}"
    )


def mark_strings(text: ColumnOrName) -> Column:
    """Prefix each string in valid JSON with a marker, so strings are identifiable after parsing."""
    return regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"')


def extract_json_fields(marked_json: ColumnOrName, *names: str) -> Column:
    """Extract the named fields of `mark_strings` output as a struct, or null for a non-object.

    For duplicate keys, the last value is used. Read each field with `extract_json_fields`,
    `decode_json_string` or `array_length`.
    """
    marked_json = to_column(marked_json)
    parsed = from_json(
        marked_json,
        _string_struct_schema(_STRING_MARKER + name for name in names),
        _STRICT_JSON_OPTIONS,
    )
    return when(
        marked_json.rlike(r"\A\s*\{"), parsed.cast(_string_struct_schema(names))
    )


def decode_json_string(field: Column) -> Column:
    """Return the decoded value of a string field, or null if the field is not a string."""
    return when(
        field.startswith(_STRING_MARKER), substr(field, lit(len(_STRING_MARKER) + 1))
    )


def array_length(field: Column) -> Column:
    """Return the length of an array field, or null if the field is not an array."""
    return when(field.startswith("["), json_array_length(field))


def _string_struct_schema(names) -> str:
    return "struct<" + ", ".join(f"`{name}`: string" for name in names) + ">"
