"""Tests for column expressions. All contact details and malformed strings are synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr

from assayer.functions.json_text import (
    json_text_field,
    parse_strict_json,
    strip_code_fence,
)
from assayer.functions.numbers import Bounds, non_negative, sample_deviation
from assayer.functions.parsing import (
    parse_date,
    parse_double,
    parse_int,
    parse_timestamp,
    with_strict_end_anchor,
)
from assayer.functions.sql_text import to_double_literal, quote_text
from assayer.functions.text import (
    tidy_code,
    tidy_email,
    tidy_flag,
    tidy_phone,
    tidy_text,
)
from assayer.functions.verdicts import severity


@pytest.fixture
def check(make_table):
    """Return a helper that asserts an expression maps each dict key to its value."""

    def assert_expression_results(
        expression, expected: dict, type_name: str = "string"
    ):
        df = make_table(f"value {type_name}", expected).frame
        assert [row[0] for row in df.select(expression(df.value)).collect()] == list(
            expected.values()
        )

    return assert_expression_results


def test_numeric_parsing_is_strict(check):
    check(
        parse_int,
        {
            "+7": 7,
            "-2147483648": -(2**31),
            "2147483648": None,
            "1.0": None,
            " 1": None,
            "٣": None,
        },
    )
    check(
        parse_double,
        {
            ".5": 0.5,
            "5.": 5.0,
            "1E3": 1000.0,
            "1d": None,
            "NaN": None,
            "1\n": None,
            "": None,
        },
    )


def test_parse_timestamp_rejects_invalid_values(check):
    valid = {
        "2024-02-29t23:59": datetime(2024, 2, 29, 23, 59),
        "2024-01-01 00:00:01.5": datetime(2024, 1, 1, 0, 0, 1, 500000),
    }
    check(
        parse_timestamp,
        valid
        | dict.fromkeys(
            ["2023-02-29 10:00", "2024-01-01 24:00", "2024-01-01", "12:30"]
        ),
    )


def test_parse_date_matches_formats_without_rollover(check):
    expected = {
        "01/02/2024": date(2024, 2, 1),
        "5 Mar 2024": date(2024, 3, 5),
        "31/04/2024": None,
        "1/2/2024": None,
    }
    check(lambda text: parse_date(text, ["dd/MM/yyyy", "d MMM yyyy"]), expected)


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("^a$", r"^a\z"),
        (r"\$5$", r"\$5\z"),
        ("[$]", "[$]"),
        (r"\Q$\E$", r"\Q$\E\z"),
        ("(?m)^a$", "(?m)^a$"),
    ],
)
def test_strict_end_anchor_ignores_literal_and_multiline_dollar_signs(
    pattern, expected
):
    assert with_strict_end_anchor(pattern) == expected


@pytest.mark.parametrize(
    ("tidy", "expected"),
    [
        (
            tidy_text,
            {"\tCafé\u00a0* &  Söhne\n": "café & söhne", "*#": None, None: None},
        ),
        (tidy_code, {" fo-1 ": "FO-1", " ": None}),
        (
            tidy_email,
            {" A.B@c .example\n": "a.b@c.example", "a@b": None, "a" * 50_000: None},
        ),
        (
            tidy_phone,
            {
                "00 999 (12) 345-678": "+99912345678",
                "0999 1234567": None,
                "+999+1234567": None,
            },
        ),
    ],
)
def test_normalization_is_idempotent(check, tidy, expected):
    check(tidy, expected)
    check(lambda text: tidy(tidy(text)), expected)


def test_unrecognized_flags_become_null(check):
    check(tidy_flag, {" YES ": True, "0": False, "2": None, "oui": None, "": None})


def test_parse_strict_json_requires_single_well_formed_value(check):
    malformed = [
        "{'a': 1}",
        '{"a": 1} and more',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a"',
        "",
    ]
    check(
        lambda text: parse_strict_json(text).isNotNull(),
        {' {"a": 1}\n': True, "[]": True} | dict.fromkeys(malformed, False),
    )


def test_json_text_field_extracts_only_strings(check):
    expected = {
        '{"a": "1"}': "1",
        '{"a": ""}': "",
        '{"a": 1}': None,
        '{"a": ["x"]}': None,
        '{"a": null}': None,
    }
    check(lambda text: json_text_field(parse_strict_json(text), "a"), expected)


def test_code_fences_are_stripped(check):
    check(
        strip_code_fence,
        {"\n```json\n{}\n```\n": "{}", "```{}": "{}", "see ```{}```": "see ```{}"},
    )


def test_nan_is_out_of_range_for_one_sided_bounds(check):
    check(
        Bounds(low=0).outside,
        {0.0: False, -1.0: True, math.inf: False, math.nan: True},
        "double",
    )
    check(
        non_negative, {0.0: 0.0, -1.0: None, math.inf: None, math.nan: None}, "double"
    )
    assert [number in Bounds(high=1) for number in (1, 2, math.nan, None)] == [
        True,
        False,
        False,
        False,
    ]


def test_severity_thresholds(check):
    check(
        severity, {None: "Low", 0.0099: "Low", 0.01: "Medium", 0.05: "High"}, "double"
    )


def test_sql_literals_round_trip(spark):
    text = "it's \\n ${env:HOME} \\${x}\n"
    number = 0.1 + 0.2
    assert spark.range(1).select(
        expr(quote_text(text)), expr(to_double_literal(number))
    ).first() == (text, number)


def test_sample_deviation_avoids_overflow_on_large_values(make_table):
    groups = {
        "huge": [1e200, -1e200, 0.0],
        "usual": [1.0, 2.0, 3.0],
        "equal": [1e300, 1e300],
        "single": [5.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    stddev_df = (
        make_table("name string, value double", rows)
        .frame.groupBy("name")
        .agg(sample_deviation(col("value")))
    )
    assert dict(stddev_df.collect()) == {
        "huge": pytest.approx(1e200),
        "usual": 1.0,
        "equal": 0.0,
        "single": None,
    }
