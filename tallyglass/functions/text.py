"""String slicing and formatting helpers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    octet_length,
    regexp_replace,
    repeat,
    shiftright,
    substr,
    substring,
    when,
)

from tallyglass.functions import ColumnOrName, to_column
from tallyglass.functions.numbers import truncated_ratio

# Size units in powers of 1024, and the threshold for switching to the next unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
SIZE_UNIT_LIMIT = 10240

# Matches characters encoded as a UTF-16 surrogate pair (two code units).
_NON_BMP_CHAR_PATTERN = r"([\x{10000}-\x{10FFFF}])"


def truncate_text(text: ColumnOrName, length: int) -> Column:
    """Truncate to `length` code points to fit a fixed-width report column."""
    return substring(text, 1, length)


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Left-pad a number with zeros to `width`. Longer numbers are not truncated."""
    digits = to_column(number).cast("string")
    return concat(repeat(lit("0"), width - F.length(digits)), digits)


def format_bytes(size: ColumnOrName) -> Column:
    """Format a byte count as an integer and a unit: 10239 is '10239 bytes', 10240 is '10 kB'."""
    size = to_column(size).cast("decimal(20,0)")
    magnitude = F.abs(size)
    scales = [1024**power for power in range(len(SIZE_UNITS))]
    limit_flags = [
        magnitude >= SIZE_UNIT_LIMIT * scale - scale // 2 for scale in scales[:-1]
    ]
    power = sum(flag.cast("int") for flag in limit_flags)
    scale = get(lit(scales), power)
    rounded = truncated_ratio(magnitude * 2 + scale, scale * 2)
    signed = when(size < 0, -rounded).otherwise(rounded)
    return concat(signed.cast("string"), lit(" "), get(lit(list(SIZE_UNITS)), power))


def utf16_slice(
    text: ColumnOrName, first_byte: ColumnOrName, last_byte: ColumnOrName
) -> Column:
    """Slice text by inclusive UTF-16 byte offsets. A `last_byte` of -1 means the end of the text.

    Returns null for null, reversed or other negative offsets. If an offset splits a character, the
    whole character is included.
    """
    first_byte = to_column(first_byte)
    last_byte = to_column(last_byte)
    first_unit = shiftright(first_byte, 1)
    last_unit = shiftright(last_byte, 1)
    num_units = when(last_byte == -1, octet_length(text)).when(
        last_byte >= first_byte, last_unit - first_unit + 1
    )
    # Duplicate each non-BMP character so that code point offsets match UTF-16 code unit offsets.
    expanded_slice = substr(
        regexp_replace(text, _NON_BMP_CHAR_PATTERN, "$1$1"), first_unit + 1, num_units
    )
    is_ascii = F.length(text) == octet_length(text)
    sliced = when(is_ascii, substr(text, first_unit + 1, num_units)).otherwise(
        regexp_replace(expanded_slice, _NON_BMP_CHAR_PATTERN + r"\1", "$1")
    )
    return when(first_byte >= 0, sliced)


def contains_any(text: ColumnOrName, *words: str) -> Column:
    """Check for any of `words` case-insensitively, without making a lowercase copy of the text."""
    return to_column(text).rlike("(?i)" + "|".join(map(re.escape, words)))
