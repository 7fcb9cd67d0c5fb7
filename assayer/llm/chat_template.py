r"""Render chat turns as training text with a loss mask, and parse them back, using only built-in Spark functions.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello[/INST]Hi!</s>[ROLE]tool[TEXT]42[/TEXT]

Texts and role names are escaped by doubling backslashes and inserting one after the first character of each control
string: ``</s>`` becomes ``<\/s>``. Escaping is lossless and prevents content from injecting turn boundaries.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    concat,
    element_at,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from assayer.llm.batches import top_level_col, with_struct_fields

BEGIN = "<s>"
ASSISTANT = "assistant"

# Start and end markers for the standard roles. Other roles are rendered as [ROLE]name[TEXT]text[/TEXT].
MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("", "</s>"),
}
ROLE_START = "[ROLE]"
TEXT_START = "[TEXT]"
TEXT_END = "[/TEXT]"

CONTROL_STRINGS = (
    BEGIN,
    ROLE_START,
    TEXT_START,
    TEXT_END,
    *filter(None, chain(*MARKERS.values())),
)

_CHUNK_CHARS = 512

_CONTROL_STRING_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_END_MARKER_PATTERN = "|".join(
    map(re.escape, [TEXT_END, *(end for _, end in MARKERS.values())])
)


def escape(text: Column) -> Column:
    return regexp_replace(
        text, rf"(?=[\\<\[])(?=\\|{_CONTROL_STRING_PATTERN}).", r"$0\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def _build_segment(turn: Column) -> Column:
    """Build a struct of the turn's escaped ``body``, ``start`` and ``end`` markers, and ``learned`` loss mask flag."""
    role = coalesce(turn.role, lit(""))
    start_cases, end_cases = (
        [when(role == name, markers[i]) for name, markers in MARKERS.items()]
        for i in (0, 1)
    )
    return struct(
        coalesce(
            *start_cases, concat(lit(ROLE_START), escape(role), lit(TEXT_START))
        ).alias("start"),
        escape(coalesce(turn.text, lit(""))).alias("body"),
        coalesce(*end_cases, lit(TEXT_END)).alias("end"),
        (role == ASSISTANT).alias("learned"),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling. Appending one sum at a time would copy the array once per turn."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    return aggregate(
        sequence(lit(0), log2(array_size(values) + 1).cast("int")), values, scan_step
    )


def with_formatted_chat(df: DataFrame, turns_col: str = "turns") -> DataFrame:
    """Add ``formatted`` text and ``loss_spans``, with one span per assistant message, excluding its markers.

    Each span has a zero-based ``start`` and a ``length``, in code points. Turn order is preserved regardless of role.
    Null roles and texts are treated as empty. An empty turns array produces only ``<s>``, and a null array produces
    nulls. No shuffle is required.
    """

    def render(segments: Column) -> Column:
        rendered_turns = transform(
            segments, lambda segment: concat(segment.start, segment.body, segment.end)
        )
        end_offsets = _prefix_sums(
            transform(rendered_turns, lambda text: length(text)).cast("array<int>")
        )
        return struct(
            concat(lit(BEGIN), array_join(rendered_turns, "")).alias("formatted"),
            array_compact(zip_with(segments, end_offsets, build_loss_span)).alias(
                "loss_spans"
            ),
        )

    def build_loss_span(segment: Column, end_offset: Column) -> Column:
        start = len(BEGIN) + end_offset - length(segment.end) - length(segment.body)
        return when(
            segment.learned,
            struct(start.alias("start"), length(segment.body).alias("length")),
        )

    # Wrap the segments in a single-element array so they are escaped once, however often they are referenced.
    return with_struct_fields(
        df,
        transform(array(transform(top_level_col(turns_col), _build_segment)), render)[
            0
        ],
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted chat text back into its turns."""

    def parse_turn(rendered_turn: Column) -> Column:
        parts = split(rendered_turn, rf"(?=[<\[])(?:{_CONTROL_STRING_PATTERN})")
        role_cases = [
            when(rendered_turn.endswith(end), role)
            for role, (_, end) in MARKERS.items()
        ]
        role = coalesce(*role_cases, unescape(try_element_at(parts, lit(-3))))
        return struct(role.alias("role"), unescape(element_at(parts, -2)).alias("text"))

    return transform(
        regexp_extract_all(
            formatted, lit(rf"(?s)\G.*?(?=[<\[])(?:{_END_MARKER_PATTERN})"), 0
        ),
        parse_turn,
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by the loss spans.

    Indexing UTF-8 by code point requires a scan from the start of the string for every span. Splitting the text
    into fixed-size chunks first keeps the cost linear in the conversation length.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        chunk_index = (span.start / _CHUNK_CHARS).cast("int")
        offset = span.start % _CHUNK_CHARS
        span_chunks = F.slice(
            chunks,
            chunk_index + 1,
            ((offset + span.length) / _CHUNK_CHARS).cast("int") + 1,
        )
        return array_join(span_chunks, "").substr(offset + 1, span.length)

    wrapped_chunks = array(
        regexp_extract_all(formatted, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    )
    span_texts = transform(
        wrapped_chunks,
        lambda chunks: transform(loss_spans, lambda span: extract_span(chunks, span)),
    )[0]
    return unescape(array_join(span_texts, ""))
