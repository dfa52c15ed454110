"""Parse raw string fields into typed values and format them for export.

Parsers return null for invalid input, regardless of the session's ANSI mode and time zone.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    format_string,
    lit,
    nullif,
    substring,
    translate,
    when,
)
from pyspark.sql.types import DataType

from paysieve.schemas import AMOUNT, INTEGER, TEXT, TIME

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark's casts alone are too permissive: they accept '5d', 'inf', '2026' and time zone offsets.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_AMOUNT_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?"
)
_WHOLE_SECONDS_LENGTH = len("YYYY-MM-DD HH:MM:SS")


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(strip(text), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return _strip_and_validate(text, _INTEGER_PATTERN).try_cast(INTEGER)


def parse_amount(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent as a finite double."""
    amount = _strip_and_validate(text, _AMOUNT_PATTERN).try_cast(AMOUNT)
    return when(F.abs(amount) < float("inf"), amount)


def parse_timestamp(text: Column) -> Column:
    """Parse a date with an optional time and no time zone, truncating to whole seconds."""
    return substring(
        _strip_and_validate(text, _TIMESTAMP_PATTERN), 1, _WHOLE_SECONDS_LENGTH
    ).try_cast(TIME)


_PARSERS = {
    INTEGER: parse_integer,
    AMOUNT: parse_amount,
    TIME: parse_timestamp,
    TEXT: blank_to_null,
}


def parse(text: Column, data_type: DataType) -> Column:
    """Parse a string field as one of the supported column types."""
    return _PARSERS[data_type](text)


def is_unparseable(text: Column, data_type: DataType) -> Column:
    """Return true if a non-blank field fails to parse. A 'nan' amount is missing, not malformed."""
    parse_failed = blank_to_null(text).isNotNull() & parse(text, data_type).isNull()
    if data_type == AMOUNT:
        return parse_failed & (lower_ascii(strip(text)) != "nan")
    return parse_failed


def format_amount(amount: Column) -> Column:
    """Format an amount with two decimal places and no exponent or thousands separators."""
    return when(amount.isNotNull(), format_string("%.2f", amount))


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS`.

    Avoids `date_format`, which shifts timestamps that fall in a DST gap of the session time zone.
    """
    return substring(time.cast(TEXT), 1, _WHOLE_SECONDS_LENGTH)


def format_field(value: Column, data_type: DataType) -> Column:
    """Format a value as a string for export."""
    if data_type == AMOUNT:
        return format_amount(value)
    if data_type == TIME:
        return format_timestamp(value)
    return value.cast(TEXT)


def _strip_and_validate(text: Column, pattern: str) -> Column:
    stripped = strip(text)
    return when(stripped.rlike(rf"\A{pattern}\z"), stripped)
