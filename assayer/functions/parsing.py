"""Strict parsers that convert strings to typed values and return null for invalid input.

Spark's casts are lenient: ``'2024'`` casts to a date and ``'1.5d'`` to a double. These parsers
validate the format before casting.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lower,
    regexp_replace,
    translate,
    try_to_date,
    when,
)

ISO_DATE_FORMAT = "yyyy-MM-dd"

ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
INTEGER_PATTERN = "[+-]?[0-9]+"
NUMBER_PATTERN = "[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
HOUR_PATTERN = "(?:[01][0-9]|2[0-3])"
MINUTE_PATTERN = "[0-5][0-9]"
TIME_PATTERN = f"{HOUR_PATTERN}:{MINUTE_PATTERN}(?::{MINUTE_PATTERN}(?:[.][0-9]+)?)?"

TRUE_WORDS = ("true", "t", "yes", "y")
FALSE_WORDS = ("false", "f", "no", "n")

_FORMAT_FIELD_PATTERNS = {
    "yyyy": "(?<year>[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "dd": "(?<day>[0-9]{2})",
    "HH": HOUR_PATTERN,
    "mm": MINUTE_PATTERN,
    "ss": MINUTE_PATTERN,
}


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern to match the entire string. Unlike ``$``, the end anchor rejects a trailing newline."""
    return rf"\A(?:{pattern})\z"


def with_strict_end_anchor(pattern: str) -> str:
    """Rewrite ``$`` in a user pattern to match only at the end of the string, unless multiline mode is set."""
    if re.search(r"\(\?[a-zA-Z]*m", pattern):
        return pattern
    token_pattern = r"(?s)\\Q.*?(?:\\E|\Z)|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\$"
    return re.sub(
        token_pattern,
        lambda match: r"\z" if match.group() == "$" else match.group(),
        pattern,
    )


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(anchor_pattern(pattern))


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format, for years 0001 to 9999."""
    return when(
        is_full_match(text, f"(?!0000){ISO_DATE_PATTERN}"), text.try_cast("date")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ISO date and time separated by a space or T. Seconds and fractional seconds are optional."""
    matches_format = is_full_match(
        text, f"(?!0000){ISO_DATE_PATTERN}[ tT]{TIME_PATTERN}"
    )
    return when(matches_format, translate(text, "t", "T").try_cast("timestamp_ntz"))


def parse_int(text: Column) -> Column:
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("int"))


def parse_bigint(text: Column) -> Column:
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    return when(is_full_match(text, NUMBER_PATTERN), text.try_cast("double"))


def parse_boolean(
    text: Column,
    true_words: Sequence[str] = TRUE_WORDS,
    false_words: Sequence[str] = FALSE_WORDS,
) -> Column:
    """Parse a boolean case-insensitively. ``true_words`` and ``false_words`` must be lowercase."""
    lowercase_text = lower(text)
    return when(lowercase_text.isin(*true_words), True).when(
        lowercase_text.isin(*false_words), False
    )


TYPE_PARSERS: dict[str, Callable[[Column], Column]] = {
    "boolean": parse_boolean,
    "int": parse_int,
    "bigint": parse_bigint,
    "double": parse_double,
    "date": parse_day,
    "timestamp": parse_timestamp,
    "string": lambda text: text,
}


def date_format_to_regex(date_format: str) -> str | None:
    """Convert a numeric date format to a regular expression, returning None for unsupported formats."""
    tokens = [
        match.group()
        for match in re.finditer(r"([A-Za-z'])\1*|[^A-Za-z']", date_format)
    ]
    fields = [token for token in tokens if re.match("[A-Za-z']", token)]
    if not set(fields) <= _FORMAT_FIELD_PATTERNS.keys() or any(
        fields.count(token) != 1 for token in ("yyyy", "MM", "dd")
    ):
        return None
    return "".join(
        _FORMAT_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens
    )


def parse_date(text: Column, date_formats: Sequence[str]) -> Column:
    """Parse a date using the first matching format. Invalid dates never roll over."""
    parsed_dates = []
    for date_format in date_formats:
        pattern = date_format_to_regex(date_format)
        if date_format == ISO_DATE_FORMAT:
            parsed_dates.append(parse_day(text))
        elif pattern is None:
            parsed_dates.append(try_to_date(text, date_format))
        else:
            iso_text = regexp_replace(
                text, anchor_pattern(pattern), "${year}-${month}-${day}"
            )
            parsed_dates.append(when(is_full_match(text, pattern), parse_day(iso_text)))
    return coalesce(*parsed_dates)
