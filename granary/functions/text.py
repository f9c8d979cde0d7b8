"""String cleaning. Whitespace and case handling are Unicode-aware, and nulls are preserved."""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    create_map,
    get,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    right,
    split,
    substr,
    transform,
    upper,
    when,
)

from granary.functions.columns import ColumnOrName, any_of, as_column

# Characters with the Unicode White_Space property. By default, Spark's trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Phone number length excluding the country code, and the domestic trunk prefix for each country code.
NATIONAL_DIGITS = 10
TRUNK_PREFIXES = {"7": "8"}


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase a string. Used to normalize names and emails for comparison."""
    return lower(strip(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def digits(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def title_case(text: ColumnOrName) -> Column:
    """Lowercase every letter that follows another letter and uppercase all others.

    Unlike ``initcap``, this also treats hyphens and apostrophes as word boundaries.
    """
    words = split(text, r"(?<!\p{L})(?=\p{L})")
    capitalized = transform(
        words,
        lambda word: concat(upper(left(word, lit(1))), lower(substr(word, lit(2)))),
    )
    return array_join(capitalized, "")


TEXT_TRANSFORMS: Mapping[str, Callable[[Column], Column]] = {
    "lowercase": lower,
    "uppercase": upper,
    "titlecase": title_case,
    "strip": strip,
    "remove_whitespace": lambda text: regexp_replace(text, f"[{WHITE_SPACE}]+", ""),
    "remove_special": lambda text: regexp_replace(
        text, f"[^a-zA-Z0-9{WHITE_SPACE}]+", ""
    ),
}


def standardize(text: ColumnOrName, steps: Sequence[str]) -> Column:
    """Apply the named :data:`TEXT_TRANSFORMS` in order. ``remove_special`` also removes non-ASCII letters."""
    result = as_column(text)
    for step in steps:
        if step not in TEXT_TRANSFORMS:
            raise ValueError(
                f"Unknown text step {step!r}; choose from {', '.join(TEXT_TRANSFORMS)}"
            )
        result = TEXT_TRANSFORMS[step](result)
    return result


def replace_values(column: ColumnOrName, replacements: Mapping[Any, Any]) -> Column:
    """Replace exact matches using a mapping, leaving unmapped values unchanged."""
    value = as_column(column)
    if not replacements:
        return value
    mapping = create_map(*(lit(item) for pair in replacements.items() for item in pair))
    return when(value.isin(list(replacements)), mapping[value]).otherwise(value)


def clean_phone(phone: ColumnOrName, country_code: str | None = None) -> Column:
    """Extract the digits of a phone number, or return null if there are none.

    If ``country_code`` is given, convert to international format: remove a leading country code or trunk prefix,
    then prepend a plus sign and the country code.
    """
    number = empty_to_null(digits(phone))
    if country_code is None:
        return number
    prefixes = [country_code]
    if country_code in TRUNK_PREFIXES:
        prefixes.append(
            f"{TRUNK_PREFIXES[country_code]}(?=[0-9]{{{NATIONAL_DIGITS}}}$)"
        )
    return concat(
        lit(f"+{country_code}"),
        regexp_replace(number, f"^(?:{'|'.join(prefixes)})", ""),
    )


def national_number(phone: ColumnOrName) -> Column:
    """Return the last ten digits, which are the same in every phone format, or null if there are fewer."""
    number = digits(phone)
    return when(length(number) >= NATIONAL_DIGITS, right(number, lit(NATIONAL_DIGITS)))


def split_parts(text: ColumnOrName, separator: str, num_parts: int) -> list[Column]:
    """Split a string and return the first ``num_parts`` parts, trimmed. Missing parts are null."""
    parts = split(text, re.escape(separator), num_parts + 1)
    return [strip(get(parts, index)) for index in range(num_parts)]


def join_parts(columns: Sequence[ColumnOrName], separator: str = " ") -> Column:
    """Concatenate non-null values with a separator, or return null if all are null."""
    parts = [as_column(column).cast("string") for column in columns]
    return when(
        any_of(part.isNotNull() for part in parts), concat_ws(separator, *parts)
    )


def email_domain(email: ColumnOrName) -> Column:
    """Extract the substring after the first ``@``, up to the next one or the end. Return null if there is no ``@``."""
    return get(split(email, "@", 3), 1)
