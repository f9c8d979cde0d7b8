"""Row-level validation rules. Rules return true or false, never null. Null inputs fail unless the rule allows them."""

import re
from collections.abc import Collection
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, lit

from granary.functions.columns import ColumnOrName, all_of, as_column, is_true
from granary.functions.dates import DayRange

# Accepted formats for email addresses (allowing Unicode letters and digits) and phone numbers.
EMAIL_PATTERN = r"[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+"
PHONE_PATTERN = r"\+7[0-9]{10}"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check that the entire string matches the pattern. Nothing is trimmed, not even a trailing newline."""
    return is_true(as_column(text).cast("string").rlike(rf"\A(?:{pattern})\z"))


def starts_with_match(text: ColumnOrName, pattern: str) -> Column:
    """Check that the pattern matches at the start of the string."""
    return is_true(as_column(text).cast("string").rlike(rf"\A(?:{pattern})"))


def contains_any(text: ColumnOrName, words: Collection[str]) -> Column:
    """Check that the string contains any of the words as a case-insensitive substring."""
    if not words:
        return lit(False)
    return is_true(as_column(text).rlike("(?iu)" + "|".join(map(re.escape, words))))


def valid_email(email: ColumnOrName) -> Column:
    """Check that the email consists of a local part, an ``@`` and a domain containing a dot."""
    return matches(email, EMAIL_PATTERN)


def valid_phone(phone: ColumnOrName, pattern: str = PHONE_PATTERN) -> Column:
    """Check that the phone number matches the pattern, by default ``+7`` followed by ten digits."""
    return matches(phone, pattern)


def in_range(column: ColumnOrName, low: Any = None, high: Any = None) -> Column:
    """Check that the value is within the inclusive bounds. Every row passes if no bounds are given.

    Supports predicate pushdown when used as a filter.
    """
    value = as_column(column)
    conditions = ([] if low is None else [value >= low]) + (
        [] if high is None else [value <= high]
    )
    return all_of([value.isNotNull(), *conditions] if conditions else [])


def one_of(column: ColumnOrName, allowed: Collection[Any]) -> Column:
    """Check that the value exactly matches an allowed value. Null passes only if ``allowed`` contains ``None``."""
    value = as_column(column)
    is_allowed = value.isNotNull() & value.isin(
        [item for item in allowed if item is not None]
    )
    return null_or(value, is_allowed) if None in allowed else is_allowed


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all the columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def contains_all(array: ColumnOrName, required: Collection[Any]) -> Column:
    """Check that the array contains every required element, in any order."""
    return is_true(all_of(array_contains(array, element) for element in required))


def is_after(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Check that both values are non-null and ``later`` is strictly after ``earlier``."""
    return is_true(as_column(later) > as_column(earlier))


def not_in_future(time_col: ColumnOrName, as_of_date: date) -> Column:
    """Check that the date or timestamp falls on or before ``as_of_date``."""
    return is_true(DayRange(last=as_of_date).holds(time_col))


def null_or(column: ColumnOrName, rule: Column) -> Column:
    """Check that the column is null or the rule passes."""
    return as_column(column).isNull() | rule
