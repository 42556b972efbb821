"""Column functions for splitting log lines and parsing their fields into typed values.

All parsers are strict and return null for malformed input. Spark's casts alone are too
lenient for logs: they trim whitespace and accept many date formats.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    rtrim,
    split,
    substring,
    substring_index,
    try_subtract,
    when,
)

from dwellmap.functions import ColumnOrName, as_column

# Separators are regular expressions.
PIPE = r"\|"
TAB = "\t"

ID_LENGTH = 11

_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
_YEAR = "(?!0000)[0-9]{4}"
_DATE_TIME = _YEAR + "-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_DATE_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_LITERAL_CHAR_PATTERN = re.compile(r"\\([^0-9A-Za-z])|([^\\.$^|?*+()\[\]{}])")


def _matches(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A{pattern}\z")


def _normalize_separator(line: ColumnOrName, separator: str) -> tuple[Column, str]:
    """Return the line and the single character that separates its fields.

    Any separator other than a literal character is replaced by a newline, which cannot occur in a line.
    """
    if not separator:
        raise ValueError("the separator must not be empty")
    if literal_match := _LITERAL_CHAR_PATTERN.fullmatch(separator):
        return as_column(line), literal_match[1] or literal_match[2]
    return array_join(split(line, separator), "\n"), "\n"


def split_fields(
    line: ColumnOrName, separator: str, keep_trailing_empty: bool = False
) -> Column:
    """Split a line on every separator, without quote handling or trimming.

    Trailing empty fields are dropped by default. A null or empty line yields an empty array.
    """
    text, delimiter = _normalize_separator(line, separator)
    if not keep_trailing_empty:
        text = rtrim(text, lit(delimiter))
    return when(text != "", split(text, re.escape(delimiter))).otherwise(array())


def count_fields(
    line: ColumnOrName, separator: str, keep_trailing_empty: bool = False
) -> Column:
    """Count the fields that :func:`split_fields` would return, without building the array."""
    text, delimiter = _normalize_separator(line, separator)
    if not keep_trailing_empty:
        text = rtrim(text, lit(delimiter))
    delimiter_count = length(text) - length(replace(text, lit(delimiter)))
    return when(text != "", delimiter_count + 1).otherwise(0)


def as_long(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer, or null on overflow."""
    return when(_matches(text, "[+-]?[0-9]+"), as_column(text).try_cast("bigint"))


def as_int(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer, or null on overflow."""
    return as_long(text).try_cast("int")


def as_decimal_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal such as ``-12.50`` as a double. Rejects exponents, plus signs and bare points."""
    return when(_matches(text, _DECIMAL), as_column(text).try_cast("double"))


def as_scaled_long(text: ColumnOrName, decimals: int) -> Column:
    """Parse a plain decimal of any length as exactly ``floor(value * 10 ** decimals)``, or null on overflow."""
    fraction = regexp_extract(text, r"\.(.*)", 1)
    truncated = concat(
        substring_index(text, ".", 1), rpad(fraction, decimals, "0")
    ).try_cast("bigint")
    needs_floor = as_column(text).startswith("-") & (
        length(rtrim(fraction, lit("0"))) > decimals
    )
    return when(
        _matches(text, _DECIMAL), try_subtract(truncated, needs_floor.cast("int"))
    )


def is_decimal_within(text: ColumnOrName, limit: int) -> Column:
    """Check whether the text is a plain decimal in ``[-limit, limit]``, compared at full precision."""
    negative_abs = concat(lit("-"), regexp_replace(text, "^-", ""))
    return coalesce(as_scaled_long(negative_abs, 0) >= -limit, lit(False))


def as_compact_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``yyyyMMdd`` format."""
    parts = (substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2))
    return when(
        _matches(text, _YEAR + "[0-9]{4}"), concat_ws("-", *parts).try_cast("date")
    )


def format_compact_date(day: ColumnOrName) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return replace(as_column(day).cast("string"), lit("-"))


def as_timestamp(text: ColumnOrName, prefix: str = "") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, preceded by the regex ``prefix``, as a timestamp without time zone."""
    timestamp_text = substring(text, -_DATE_TIME_LENGTH, _DATE_TIME_LENGTH)
    return when(
        _matches(text, prefix + _DATE_TIME), timestamp_text.try_cast("timestamp_ntz")
    )


def has_id_length(subscriber: ColumnOrName) -> Column:
    """Check whether the value has the length of a subscriber ID, without validating its characters."""
    return length(subscriber) == ID_LENGTH


def is_valid_subscriber_id(subscriber: ColumnOrName) -> Column:
    """Check whether the value is a dialable subscriber ID: ``ID_LENGTH`` digits with no leading zero."""
    return _matches(subscriber, f"[1-9][0-9]{{{ID_LENGTH - 1}}}")


def is_station_key(station: ColumnOrName) -> Column:
    """Check whether the value is a valid grid lookup key: ``lac_ci`` with both parts non-empty."""
    return _matches(station, "[^_]+_[^_]+")
