"""Parse strict JSON from free text into Spark variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from assayer.functions.text import strip_whitespace


def parse_strict_json(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one strict JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with its own hash appended as a sentinel. The sentinel is the
    second element only if the parser consumed the entire text as a single value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    return when(
        try_variant_get(wrapped, "$[1]", "string") == sentinel,
        try_variant_get(wrapped, "$[0]", "variant"),
    )


def parse_strict_json_object(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one strict JSON object."""
    return when(text.rlike(r"\A\s*\{"), parse_strict_json(text))


def json_field(document: Column, name: str) -> Column:
    """Extract a field of any type as a string, returning null if it is missing or null."""
    return try_variant_get(document, f"$.{name}", "string")


def json_text_field(document: Column, name: str) -> Column:
    """Extract a string field, returning null if it is missing or has another type."""
    field_type = schema_of_variant(try_variant_get(document, f"$.{name}", "variant"))
    return when(field_type == "STRING", json_field(document, name))


def json_elements(document: Column) -> Column:
    """Convert a JSON array to an array of variants, returning null for any other value."""
    return try_variant_get(document, "$", "array<variant>")


def strip_code_fence(text: Column) -> Column:
    """Remove surrounding whitespace and any enclosing Markdown code fence."""
    without_opening_fence = regexp_replace(
        strip_whitespace(text), r"\A```[A-Za-z]*", ""
    )
    return strip_whitespace(regexp_replace(without_opening_fence, r"```\z", ""))
