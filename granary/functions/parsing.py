"""Strict parsing of strings into typed values. Invalid values become null instead of raising an error.

Spark's casts are lenient (``1d`` parses as a number, ``2024-3`` as a date), so every cast is guarded by a regex.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from granary.functions.columns import ColumnOrName, as_column

ISO_DATE = "yyyy-MM-dd"

# Date formats found in manually maintained tables. Formats that end in the year are always day-first.
MIXED_DATE_FORMATS = (ISO_DATE, "dd/MM/yyyy", "dd.MM.yyyy", "yyyy/MM/dd")

_DATE_FIELDS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "dd": "(?<day>[0-9]{2})",
}
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    return when(as_column(text).rlike(rf"\A{pattern}\z"), as_column(text))


def _date_format_to_regex(layout: str) -> str:
    if any(layout.count(field) != 1 for field in _DATE_FIELDS):
        raise ValueError(
            f"The date layout {layout!r} must hold each of yyyy, MM and dd once"
        )
    return "".join(
        _DATE_FIELDS.get(part, re.escape(part))
        for part in re.split("(yyyy|MM|dd)", layout)
    )


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer consisting of an optional minus sign followed by digits."""
    return _null_unless_matches(text, "-?[0-9]+").try_cast(data_type)


def parse_whole(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer, allowing a zero fractional part: ``4.0`` becomes 4 and ``2.5`` becomes null."""
    return substring_index(
        _null_unless_matches(text, r"-?[0-9]+(?:\.0+)?"), ".", 1
    ).try_cast(data_type)


def parse_decimal(
    text: ColumnOrName, data_type: str = "double", exponent: bool = False
) -> Column:
    """Parse a number with an optional fractional part. Decimal types round ties away from zero."""
    return _null_unless_matches(
        text, _DECIMAL_PATTERN + ("(?:[eE][+-]?[0-9]{1,4})?" if exponent else "")
    ).try_cast(data_type)


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``1`` as true and ``false`` or ``0`` as false, ignoring case."""
    lowercased = lower(text)
    return when(lowercased.isin("true", "1"), True).when(
        lowercased.isin("false", "0"), False
    )


def parse_date(text: ColumnOrName, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a zero-padded date using the first format that yields a valid date."""
    candidates = []
    for date_format in formats:
        pattern = _date_format_to_regex(date_format)
        matched = _null_unless_matches(text, pattern)
        iso = (
            matched
            if date_format == ISO_DATE
            else regexp_replace(matched, pattern, "${year}-${month}-${day}")
        )
        candidates.append(iso.try_cast("date"))
    return coalesce(*candidates)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without a time zone."""
    return _null_unless_matches(
        text, f"{_date_format_to_regex(ISO_DATE)} {_TIME_PATTERN}"
    ).try_cast("timestamp_ntz")


def parse_local_time(text: ColumnOrName) -> Column:
    """Parse an ISO date with an optional time as a local timestamp, discarding any time zone."""
    return _null_unless_matches(
        text, f"{_date_format_to_regex(ISO_DATE)}(?:[ T].+)?"
    ).try_cast("timestamp_ntz")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp ending in ``Z`` or an offset into UTC, regardless of the session time zone."""
    pattern = rf"{_date_format_to_regex(ISO_DATE)}T{_TIME_PATTERN}(?:\.[0-9]+)?(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})"
    epoch_micros = unix_micros(
        _null_unless_matches(text, pattern).try_cast("timestamp_ltz")
    )
    return timestamp_add(
        "MICROSECOND", epoch_micros, lit("1970-01-01").cast("timestamp_ntz")
    )


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string using this module's strictest parser for the given data type."""
    match data_type:
        case StringType():
            return as_column(text)
        case IntegralType():
            return parse_integer(text, data_type.simpleString())
        case FractionalType():
            return parse_decimal(text, data_type.simpleString())
        case BooleanType():
            return parse_boolean(text)
        case DateType():
            return parse_date(text)
        case TimestampNTZType():
            return parse_timestamp(text)
    raise TypeError(f"Text cannot be converted to {data_type.simpleString()}")
