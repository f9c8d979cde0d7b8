"""Edge case tests for column expressions."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, parse_json

from granary.functions import dates, numbers, parsing, rules, text
from granary.functions.json_values import cast_json
from granary.session import default_settings, small_table
from tests.support import as_tuples

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input to its expected output."""

    def assert_expression(expression, cases, data_type="string"):
        input_df = small_table(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(
                as_tuples(
                    input_df.select("value", expression(col("value")).alias("result"))
                )
            )
            == cases
        )

    return assert_expression


def test_strip_removes_unicode_whitespace(check):
    check(
        text.strip,
        {f"\t a b{NBSP}\r\n": "a b", "\N{IDEOGRAPHIC SPACE}": "", "": "", None: None},
    )


def test_title_case_capitalizes_after_non_letters(check):
    check(
        text.title_case,
        {
            "ROSTOV-on-don": "Rostov-On-Don",
            "о'РЖЕВ 2ой": "О'Ржев 2Ой",
            " a": " A",
            None: None,
        },
    )


def test_standardize_applies_steps_in_order(check):
    check(
        lambda value: text.standardize(value, ["remove_special", "strip"]),
        {"Ёж a-1!": "a1"},
    )
    check(
        lambda value: text.standardize(value, ["strip", "remove_special"]),
        {"Ёж a-1!": " a1"},
    )
    with pytest.raises(ValueError, match="Unknown text step"):
        text.standardize("value", ["shout"])


def test_clean_phone_normalizes_to_international_format(check):
    cases = {
        "8 (000) 111-22-33": "+70001112233",
        "0001112233": "+70001112233",
        "+70001112233": "+70001112233",
    }
    check(
        lambda value: text.clean_phone(value, "7"),
        {**cases, "800": "+7800", "ask": None, None: None},
    )
    check(
        lambda value: text.clean_phone(value, "44"),
        {"80001112233": "+4480001112233", "44 1": "+441"},
    )
    check(text.clean_phone, {"8 (000) 1": "80001"})


def test_replace_values_requires_exact_match(check):
    cases = {"a": "x", "aa": "aa", "b": None, None: None}
    check(lambda value: text.replace_values(value, {"a": "x", "b": None}), cases)


def test_split_parts_treats_separator_as_literal(check):
    check(
        lambda value: array(text.split_parts(value, ".", 2)),
        {"a . b.c": ["a", "b"], "a": ["a", None]},
    )


def test_numbers_are_parsed_strictly(check):
    invalid_cases = dict.fromkeys(
        ["1d", "1e3", " 1", "1\n", "1,5", "+1", "NaN", "", None]
    )
    check(
        parsing.parse_integer,
        {**invalid_cases, "-007": -7, "4.0": None, "9" * 19: None},
    )
    check(parsing.parse_whole, {**invalid_cases, "4.00": 4, "2.5": None})
    decimal_cases = {"-1.005": Decimal("-1.01"), "99.995": None}
    check(
        lambda value: parsing.parse_decimal(value, "decimal(4,2)"),
        {**invalid_cases, **decimal_cases},
    )


def test_parse_date_requires_valid_date_in_supported_format(check):
    expected = date(2024, 2, 1)
    cases = {
        **dict.fromkeys(
            ["2024-02-01", "01/02/2024", "01.02.2024", "2024/02/01"], expected
        ),
        None: None,
    }
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-1",
            "01/02.2024",
            "01x02x2024",
            "0000-01-01",
            "2024-02-01 ",
        ]
    )
    check(
        lambda value: parsing.parse_date(value, parsing.MIXED_DATE_FORMATS),
        {**cases, **invalid_cases},
    )


def test_timestamps_are_independent_of_session_time_zone(spark, check):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 250000)
    with default_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        instants = ["2025-03-09T02:30:00.25Z", "2025-03-09T05:30:00.25+03:00"]
        check(
            parsing.parse_instant,
            {**dict.fromkeys(instants, dst_gap_time), "2025-03-09": None},
        )
        check(
            parsing.parse_local_time,
            {"2025-03-09T02:30:00.25+03:00": dst_gap_time, "2025": None},
        )
        check(
            lambda value: value == dates.timestamp_ntz_literal(dst_gap_time),
            {dst_gap_time: True},
            "timestamp_ntz",
        )


@pytest.mark.parametrize(
    ("closed", "ends"),
    [("left", "10"), ("right", "01"), ("both", "11"), ("neither", "00")],
)
def test_in_window_includes_only_closed_endpoints(check, closed, ends):
    start = datetime(2025, 1, 1)
    end = datetime(2025, 1, 3)
    cases = {
        start: ends[0] == "1",
        datetime(2025, 1, 2): True,
        end: ends[1] == "1",
        None: None,
    }
    check(
        lambda value: dates.in_window(value, start, end, closed), cases, "timestamp_ntz"
    )


def test_date_range_includes_entire_last_day(check):
    date_range = dates.DayRange(last=date(2025, 1, 1))
    check(
        date_range.holds,
        {datetime(2025, 1, 1, 23, 59): True, datetime(2025, 1, 2): False},
        "timestamp_ntz",
    )
    with pytest.raises(ValueError, match="after the last day"):
        dates.DayRange(date(2025, 1, 2), date(2025, 1, 1))


def test_bin_label_respects_closed_side(check):
    right_closed = {
        -1: None,
        0: "low",
        5: "low",
        6: "high",
        9: "high",
        10: None,
        None: None,
    }
    check(
        lambda value: numbers.bin_label(value, [0, 5, 9], ["low", "high"]),
        right_closed,
        "int",
    )
    left_closed = {0: "low", 5: "high", 99: "high"}
    check(
        lambda value: numbers.bin_label(
            value, [0, 5, math.inf], ["low", "high"], right=False
        ),
        left_closed,
        "int",
    )
    with pytest.raises(ValueError, match="rising edges"):
        numbers.bin_label("value", [5, 0], ["low"])


def test_clamp_preserves_null(check):
    check(
        lambda value: numbers.clamp(value, 0, 9),
        {-1: 0, 4: 4, 10: 9, None: None},
        "int",
    )


def test_validation_rules_never_return_null(check):
    check(
        rules.valid_email,
        {
            "ёж@почта.тест": True,
            "a@b.c\n": False,
            " a@b.c": False,
            "a@b": False,
            None: False,
        },
    )
    check(
        rules.valid_phone, {"+70001112233": True, "+700011122334": False, None: False}
    )
    check(
        lambda value: rules.in_range(value, 0, 5),
        {0: True, 5: True, 6: False, None: False},
        "int",
    )
    check(rules.in_range, {None: True}, "int")
    check(
        lambda value: rules.one_of(value, ["a"]), {"a": True, "A": False, None: False}
    )
    check(lambda value: rules.one_of(value, ["a", None]), {"b": False, None: True})
    check(
        lambda value: rules.contains_any(value, ["a.b", "ёж"]),
        {"x\nЁЖик": True, "axb": False, None: False},
    )


def test_cast_json_does_not_coerce_types(check):
    schema = "n int, s string, price decimal(5,2), raw binary, flags array<boolean>"
    matching_json = '{"n": 1, "s": "x", "price": {"$numberDecimal": "1.5"}, "raw": {"$binary": {"base64": "AAE="}}}'
    mismatched_json = (
        '{"n": "1", "s": 1, "price": 1.5, "raw": "AAE=", "flags": [true, "true"]}'
    )
    cases = {
        matching_json: {
            "n": 1,
            "s": "x",
            "price": Decimal("1.5"),
            "raw": b"\0\1",
            "flags": None,
        },
        mismatched_json: {
            "n": None,
            "s": None,
            "price": None,
            "raw": None,
            "flags": [True, None],
        },
    }
    check(lambda value: cast_json(parse_json(value), schema), cases)
