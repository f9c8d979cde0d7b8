"""Load the DuckDB SQL statements stored alongside the jobs.

A job's statement defines its expected output from the source tables, independently of Spark. Within a
statement, ``@name`` expands to the named statement and ``@name(column)`` expands to the matching template in
``EXPRESSIONS``.
"""

import re
from functools import cache
from pathlib import Path

EXPRESSIONS = {
    "strip": r"regexp_replace(VALUE, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')",
    "digits": "regexp_replace(VALUE, '[^0-9]', '', 'g')",
    "title": (
        r"CASE WHEN VALUE = '' THEN '' ELSE array_to_string([upper(part[1]) || lower(part[2:]) "
        r"FOR part IN regexp_extract_all(VALUE, '\pL+|\PL+')], '') END"
    ),
    "is_email": r"coalesce(regexp_full_match(VALUE, '[\pL\pN_.-]+@[\pL\pN_.-]+\.[\pL\pN_]+'), false)",
    "phone": (
        "CASE WHEN @digits(VALUE) = '' THEN NULL "
        "WHEN @digits(VALUE) LIKE '8__________' THEN '+7' || @digits(VALUE)[2:] "
        "WHEN @digits(VALUE) LIKE '7%' THEN '+' || @digits(VALUE) ELSE '+7' || @digits(VALUE) END"
    ),
    "iso_date": (
        r"CASE WHEN regexp_full_match(VALUE, '\d{4}-\d\d-\d\d') AND VALUE NOT LIKE '0000%' "
        "THEN TRY_CAST(VALUE AS DATE) END"
    ),
    "mixed_date": (
        r"CASE WHEN regexp_full_match(VALUE, '\d{4}.\d\d.\d\d|\d\d.\d\d.\d{4}') AND VALUE NOT LIKE '%0000%' "
        "THEN try_strptime(VALUE, ['%Y-%m-%d', '%d/%m/%Y', '%d.%m.%Y', '%Y/%m/%d'])::DATE END"
    ),
    "json_string": "CASE WHEN json_type(VALUE) = 'VARCHAR' THEN json_extract_string(VALUE, '$') END",
    "json_integer": "CASE WHEN json_type(VALUE) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(VALUE AS BIGINT) END",
    "json_number": "CASE WHEN json_type(VALUE) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(VALUE AS DOUBLE) END",
    "json_list": "CASE WHEN json_type(VALUE) = 'ARRAY' THEN json_extract(VALUE, '$[*]') END",
}

_PLACEHOLDER = re.compile(r"(?<![\w'])@([a-z_]+)(?:\(([^()]*)\))?")


@cache
def statement_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def expand_placeholders(sql: str) -> str:
    """Recursively expand the placeholders in ``sql`` into plain SQL."""

    def expand_match(match: re.Match) -> str:
        name, argument = match.groups()
        if argument is None:
            return f"(\n{load_statement(name)}\n)"
        return expand_placeholders(EXPRESSIONS[name].replace("VALUE", argument))

    return _PLACEHOLDER.sub(expand_match, sql)


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    return expand_placeholders(statement_files()[name].read_text("utf-8").strip())
