"""Idempotent expressions for normalising text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    trim,
    upper,
    when,
)

from assayer.functions.parsing import (
    FALSE_WORDS,
    TRUE_WORDS,
    anchor_pattern,
    parse_boolean,
)

# Possessive quantifiers keep the regex engine from recursing on very long values.
EMAIL_PATTERN = r"[a-z0-9._-]++@[a-z0-9-]++(?:\.[a-z0-9-]++)++"
PHONE_PATTERN = r"\+[0-9]{8,15}"

ALLOWED_PUNCTUATION = ".,;&'@+/-"


def blank_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks; ``trim`` only removes spaces."""
    return btrim(text, lit(" \t\n\r\f\v"))


def trim_and_lower(text: Column) -> Column:
    """Trim and lowercase the text for comparison."""
    return lower(trim(text))


def tidy_text(text: Column) -> Column:
    """Normalise text to lowercase letters, digits, single spaces and allowed punctuation, or null if none remain."""
    with_spaces = regexp_replace(text, r"[\t\n\r\u00a0]", " ")
    cleaned = regexp_replace(
        with_spaces, rf"[^\p{{L}}\p{{M}}\p{{Nd}} {ALLOWED_PUNCTUATION}]", ""
    )
    return blank_to_null(trim_and_lower(regexp_replace(cleaned, " {2,}", " ")))


def tidy_code(text: Column) -> Column:
    """Trim and uppercase a key or code, returning null if the result is empty."""
    return blank_to_null(upper(trim(text)))


def tidy_email(text: Column) -> Column:
    """Lowercase an email address and remove whitespace, returning null if the result is invalid."""
    address = lower(regexp_replace(text, r"[ \t\n\r]", ""))
    return regexp_substr(address, lit(anchor_pattern(EMAIL_PATTERN)))


def tidy_phone(text: Column) -> Column:
    """Normalise an international phone number to + and digits, or null if invalid. No country code is inferred."""
    number = regexp_replace(regexp_replace(text, "[^0-9+]", ""), r"\A00", "+")
    return regexp_substr(number, lit(anchor_pattern(PHONE_PATTERN)))


def tidy_flag(text: Column) -> Column:
    """Parse common boolean representations, including 1 and 0, returning null for anything else."""
    return parse_boolean(trim(text), (*TRUE_WORDS, "1"), (*FALSE_WORDS, "0"))


def repair_state(original: Column, cleaned: Column) -> Column:
    """Classify the result of cleaning a value as missing, invalid, unchanged or repaired."""
    return (
        when(original.isNull(), "missing")
        .when(cleaned.isNull(), "invalid")
        .when(cleaned == original, "unchanged")
        .otherwise("repaired")
    )
