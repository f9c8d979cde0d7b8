"""Validate and prune JSON that Spark's parser rejects.

The parser limits nesting to 999 levels, and numbers, keys and strings to 1,000, 50,000 and 20 million characters
respectively. Input over these limits fails the same way as malformed JSON; these expressions distinguish the two.
They are non-recursive, so no input can cause a stack overflow, and run in O(n log n) time for n characters.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    exists,
    get,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_json,
    when,
)

MAX_NESTING_DEPTH = 999

# Documents and tokens up to this size never exceed the parser's limits.
SAFE_PARSE_BYTES = 1000

# Token patterns from RFC 8259.
_WHITESPACE = r"[ \t\n\r]*+"
_UNTERMINATED_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+'
_STRING = f'{_UNTERMINATED_STRING}"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[Ee][+-]?[0-9]++)?+"
_OBJECT_KEY = rf"{_STRING}{_WHITESPACE}:"

# A segment spans one comma to the next: any container openings, one leaf value, then any closing brackets.
_CONTAINER_START = rf"\[{_WHITESPACE}(?!\])|\{{{_WHITESPACE}{_OBJECT_KEY}{_WHITESPACE}"
_LEAF = rf"{_STRING}|{_NUMBER}|true|false|null|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}}"
_SEGMENT = rf"{_WHITESPACE}(?:{_CONTAINER_START})*+(?>{_LEAF})[\]}} \t\n\r]*+"
_VALID_TOKEN_SEQUENCE = (
    rf"\A{_SEGMENT}(?:,(?:{_WHITESPACE}{_OBJECT_KEY})?+{_SEGMENT})*+\z"
)

# An incomplete string or literal (true, false, null) at the end of the input.
_TRUNCATED_STRING = rf'\A((?:[^"]++|{_STRING})*+){_UNTERMINATED_STRING}(?:\\(?:u[0-9A-Fa-f]{{0,3}})?)?\z'
_TRUNCATED_LITERAL = r"(?<![^\[,: \t\n\r])(?:t|tr|tru|f|fa|fal|fals|n|nu|nul)\z"

# Suffixes that can complete a truncated segment: nothing, a value or final digit, a colon and value, or a full member.
_SEGMENT_COMPLETIONS = ["", "0", ":0", '"":0']

# A fragment is a run of short tokens between brackets, a single long token, or a bracket, tried in that order.
_SHORT_TOKEN = (
    r'"(?:[^"\\]|\\.){0,999}+"|[-0-9][-+.0-9Ee]{0,998}+(?![-+.0-9Ee])|[^-0-9"\[\]{}]++'
)
_LONG_TOKEN = f"{_OBJECT_KEY}|{_STRING}|{_NUMBER}"
_FRAGMENT = f"(?:{_SHORT_TOKEN})++|{_LONG_TOKEN}|."


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def _with_nesting_levels(pieces: Column) -> Column:
    """Annotate each fragment with its nesting ``level`` and ``position``. Brackets count as inside their container.

    Levels are computed with a prefix sum that doubles its stride on each pass.
    """

    def prefix_sum_step(sums: Column, pass_idx: Column) -> Column:
        stride = call_function("shiftleft", lit(1), pass_idx)
        return transform(
            sums, lambda total, idx: total + coalesce(get(sums, idx - stride), lit(0))
        )

    def get_level_delta(fragment: Column, idx: Column) -> Column:
        return fragment.isin("[", "{").cast("int") - when(
            get(pieces, idx - 1).isin("]", "}"), 1
        ).otherwise(0)

    def build_entry(level: Column, idx: Column) -> Column:
        return struct(
            level.alias("level"), idx.alias("position"), pieces[idx].alias("piece")
        )

    passes = sequence(lit(0), log2(size(pieces) + 1).cast("int"))
    return transform(
        aggregate(passes, transform(pieces, get_level_delta), prefix_sum_step),
        build_entry,
    )


def _is_well_formed(text: Column, container_pattern: str) -> Column:
    """Check that the token sequence is valid and each container's brackets match ``container_pattern``.

    A regex validates the tokens and their order. Each comma is then rewritten to close and reopen the container type
    it requires. This leaves only brackets, which are balanced if they pair up at every nesting level.
    """

    def brackets_match(brackets: Column) -> Column:
        by_level = array_join(sort_array(_with_nesting_levels(brackets))["piece"], "")
        return by_level.rlike(rf"\A(?:{container_pattern})*+\z")

    structure = text
    for pattern, replacement in (
        (_STRING, ""),
        (f",{_WHITESPACE}:", "}{"),
        (",", "]["),
        (r"[^\[\]{}]++", ""),
        (r"\[]|\{}", ""),
    ):
        structure = regexp_replace(structure, pattern, replacement)
    return text.rlike(_VALID_TOKEN_SEQUENCE) & _evaluate_once(
        split(structure, ""), brackets_match
    )


def is_valid_json(text: Column) -> Column:
    """Check whether the string is exactly one valid JSON value, of any depth or size."""
    return _is_well_formed(text, r"\[\]|\{\}")


def is_valid_json_prefix(text: Column) -> Column:
    """Check whether the string is a prefix of valid JSON, such as a payload truncated in transit."""

    def can_complete(prefix: Column) -> Column:
        candidates = transform(
            lit(_SEGMENT_COMPLETIONS), lambda suffix: concat(prefix, suffix)
        )
        return exists(
            candidates, lambda candidate: _is_well_formed(candidate, r"\[\]?+|\{\}?+")
        )

    return _evaluate_once(
        regexp_replace(
            regexp_replace(text, _TRUNCATED_STRING, '$1""'), _TRUNCATED_LITERAL, "0"
        ),
        can_complete,
    )


def _sanitize_fragment(fragment: Column) -> Column:
    is_key = fragment.endswith(":")
    standalone_json = when(is_key, concat(lit("{"), fragment, lit("0}"))).otherwise(
        fragment
    )
    is_long_token = (octet_length(fragment) > SAFE_PARSE_BYTES) & fragment.rlike(
        rf"\A(?:{_LONG_TOKEN})\z"
    )
    nearest_double = replace(
        fragment.try_cast("double").cast("string"), lit("Infinity"), lit("1e999")
    )
    replacement = (
        when(is_key, '"":')
        .when(fragment.startswith('"'), "null")
        .otherwise(nearest_double)
    )
    return when(
        is_long_token & try_parse_json(standalone_json).isNull(), replacement
    ).otherwise(fragment)


def prune_json(text: Column) -> Column:
    """Replace only the parts of a valid JSON string that exceed the parser's limits.

    Containers nested too deeply and oversized strings become null. Oversized keys become empty strings, and
    oversized numbers are rounded to the nearest double.
    """

    def prune_fragment(entry: Column) -> Column:
        level, fragment = entry["level"], entry["piece"]
        starts_pruned_container = (level == MAX_NESTING_DEPTH + 1) & fragment.isin(
            "[", "{"
        )
        return when(level <= MAX_NESTING_DEPTH, _sanitize_fragment(fragment)).when(
            starts_pruned_container, "null"
        )

    return array_join(
        transform(
            _evaluate_once(
                regexp_extract_all(text, lit(_FRAGMENT), 0), _with_nesting_levels
            ),
            prune_fragment,
        ),
        "",
    )
