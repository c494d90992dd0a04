"""Strict parsing of raw text into declared types.

Spark's casts are lenient: they accept exponents, tabs and trailing text after a date. Each value is
therefore validated against its type's regex first. Malformed, out-of-range or oversized values
become null and never fail the job; ``classify_parse_error`` reports the reason.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    format_string,
    lit,
    regexp_substr,
    rpad,
    substring_index,
    translate,
    trim,
    when,
    zeroifnull,
)

from tallyhouse.functions.clock import subtract_days, timestamp_literal
from tallyhouse.functions.text import width
from tallyhouse.model.spec import SPARK_TYPES, Kind

_INTEGER = "-?[0-9]+"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_YEAR_FROM_1753 = "(175[3-9]|17[6-9][0-9]|1[89][0-9]{2}|[2-9][0-9]{3})"
_DATE = _YEAR_FROM_1753 + "-[0-9]{1,2}-[0-9]{1,2}"
_RELATIVE_TIME = "now(-[0-9]{1,4})?"

_PATTERN_BY_KIND = {
    Kind.ID: _INTEGER,
    Kind.INT: _INTEGER,
    Kind.SMALLINT: _INTEGER,
    Kind.TINYINT: _INTEGER,
    Kind.BIT: _INTEGER,
    Kind.MONEY: rf"{_INTEGER}(\.[0-9]+)?",
    Kind.DATE: _DATE,
    Kind.TIME: _TIME,
    Kind.DATETIME: f"{_DATE}( {_TIME})?",
    Kind.UUID: r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",
}
_BOUNDED_NUMERIC_KINDS = (Kind.ID, Kind.INT, Kind.SMALLINT, Kind.TINYINT, Kind.MONEY)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def is_relative_time(text: Column) -> Column:
    """Check whether a literal is ``now`` or ``now-N``."""
    return _matches_pattern(text, _RELATIVE_TIME)


def _parse_relative_time(text: Column, load_time: datetime) -> Column:
    days = zeroifnull(regexp_substr(text, lit("[0-9]+")).try_cast("int"))
    return when(
        is_relative_time(text), subtract_days(timestamp_literal(load_time), days)
    )


def parse_literal(
    text: Column,
    kind: Kind,
    max_length: Column | int | None = None,
    load_time: datetime | None = None,
) -> Column:
    """Parse a literal into a typed value, returning null if it is invalid.

    ``max_length`` is the declared width of a text column. If ``load_time`` is set, a datetime may
    also be written as ``now``, or ``now-N`` for N days earlier.
    """
    if kind is Kind.TEXT:
        return when(width(text) <= max_length, text)
    if kind is Kind.CHAR:
        return when(width(text) <= max_length, rpad(text, max_length, " "))

    literal = when(_matches_pattern(text, _PATTERN_BY_KIND[kind]), trim(text))
    if kind is Kind.BIT:
        return literal.rlike("[1-9]")
    if kind is Kind.UUID:
        return translate(literal, "abcdef", "ABCDEF")
    if kind is Kind.TIME:
        return literal.cast("interval hour to second").cast("int")

    value = literal.try_cast(SPARK_TYPES[kind])
    if kind is Kind.TINYINT:
        return when(value.between(0, 255), value)
    if kind is Kind.DATETIME and load_time is not None:
        return coalesce(value, _parse_relative_time(text, load_time))
    return value


def classify_parse_error(text: Column, kind: Kind) -> Column:
    """Classify why a non-null literal failed to parse: too_wide, out_of_range or unconvertible."""
    if kind in (Kind.TEXT, Kind.CHAR):
        return lit("too_wide")
    if kind in _BOUNDED_NUMERIC_KINDS:
        return when(
            _matches_pattern(text, _PATTERN_BY_KIND[kind]), "out_of_range"
        ).otherwise("unconvertible")
    return lit("unconvertible")


def format_literal(value: Column, kind: Kind) -> Column:
    """Format a value as a literal that round-trips through ``parse_literal``, to whole seconds."""
    if kind is Kind.BIT:
        return value.cast("int").cast("string")
    if kind is Kind.TIME:
        parts = (floor(value / 3600), floor(value / 60) % 60, value % 60)
        return when(value.isNotNull(), format_string("%02d:%02d:%02d", *parts))
    if kind is Kind.DATETIME:
        return substring_index(value.cast("string"), ".", 1)
    return value.cast("string")
