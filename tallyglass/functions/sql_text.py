"""Parse tracing comments and mask literals in logged SQL statements.

The patterns use possessive quantifiers, so they run in linear time and do not overflow the stack on
long statements.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    struct,
    trim,
)

from tallyglass.functions import ColumnOrName, to_column

_LEADING_COMMENT_PATTERN = r"(?s)\A\s*+/\*(.*?)\*/"
_TAG_PATTERN = r"(?<![^\s,'])([^\s,=']++)='([^']*+)'"
_STRING_LITERAL_PATTERN = r"(?:'[^']*+')++"
_NUMBER_LITERAL_PATTERN = r"(?<![A-Za-z0-9_$@])[0-9]++(?:\.[0-9]++)?"


def parse_comment_tags(sql: ColumnOrName) -> Column:
    """Parse the leading comment's name='value' tags, in reverse order, for `get_tag_value`."""
    comment = regexp_extract(sql, _LEADING_COMMENT_PATTERN, 1)
    return struct(
        reverse(regexp_extract_all(comment, lit(_TAG_PATTERN), 1)).alias("names"),
        reverse(regexp_extract_all(comment, lit(_TAG_PATTERN), 2)).alias("values"),
    )


def get_tag_value(tags: ColumnOrName, name: str) -> Column:
    """Return the last value of the named tag, or null if it is missing."""
    tags = to_column(tags)
    return get(tags["values"], (array_position(tags["names"], name) - 1).cast("int"))


def extract_statement(sql: ColumnOrName) -> Column:
    """Return the statement without its leading comment or surrounding whitespace."""
    return btrim(_strip_leading_comment(sql), lit(string.whitespace))


def masked_statement(sql: ColumnOrName) -> Column:
    """Strip the leading comment, mask strings and numbers with `?`, and collapse whitespace."""
    masked = regexp_replace(_strip_leading_comment(sql), _STRING_LITERAL_PATTERN, "?")
    masked = regexp_replace(masked, _NUMBER_LITERAL_PATTERN, "?")
    return trim(regexp_replace(masked, r"\s++", " "))


def _strip_leading_comment(sql: ColumnOrName) -> Column:
    return regexp_replace(sql, _LEADING_COMMENT_PATTERN, "")
