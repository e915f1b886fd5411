"""Strict parsers for string fields. Each returns null for malformed input and never raises.

Spark's casts alone are too permissive for validating exports: they accept ``NaN``, ``1d``,
hexadecimal floats and partial dates. Every parser therefore validates the format first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampType

from tillwise.functions.columns import ColumnOrName, as_column, empty_as_null

_PADDING_PATTERN = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+\d++\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a line on commas outside quotes. Unlike ``from_csv``, this accepts any number of fields."""
    line = as_column(line)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquoted(cell: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    unescaped = F.replace(
        F.regexp_replace(cell, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unescaped).otherwise(cell)


def get_csv_field(fields: ColumnOrName, index: Column | int) -> Column:
    """Return one unquoted field from the output of ``split_csv_line``, or null if it is empty or missing."""
    return empty_as_null(unquoted(F.get(fields, index)))


def parse_header(line: ColumnOrName) -> Column:
    return F.transform(split_csv_line(line), lambda cell: trim_padding(unquoted(cell)))


def is_non_blank(line: ColumnOrName) -> Column:
    """Return whether a line contains anything other than spaces and therefore counts as a row."""
    return F.ltrim(line) != ""


def trim_padding(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and control characters (up to U+0020), preserving non-breaking spaces."""
    text = as_column(text)
    # Fast path: the regex is slow, and checking the first and last bytes skips it for almost every field.
    is_trimmed = (text >= "!") & (F.substring(text.cast("binary"), -1, 1) >= b"!")
    return F.when(is_trimmed, text).otherwise(
        F.regexp_replace(text, _PADDING_PATTERN, "")
    )


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    number = _null_unless_matches(text, _DECIMAL_PATTERN).try_cast("double")
    # Values such as 1e999 match the pattern but overflow to infinity.
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def to_int32(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer. Decimal notation such as ``2.0`` is rejected."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast("int")


def to_int64(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast("bigint")


def to_time(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp as UTC, regardless of the session time zone."""
    return F.concat(
        _null_unless_matches(text, _TIMESTAMP_PATTERN), F.lit("Z")
    ).try_cast("timestamp")


# Narrower types come first.
TYPE_PARSERS = {
    IntegerType(): to_int32,
    LongType(): to_int64,
    DoubleType(): to_number,
    TimestampType(): to_time,
}

# Parsers for the non-string transaction columns.
FIELD_PARSERS = {
    "date": to_time,
    "price": to_number,
    "quantity": to_int32,
    "discount_pct": to_number,
    "total_amount": to_number,
}


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text)
