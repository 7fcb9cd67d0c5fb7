"""Normalise chat records from different layouts to one schema: a list of turns, each with a role and text.

A record's schema fingerprint is the hash of its nested field paths. Each distinct fingerprint is matched to a
layout once, and the layout defines how fields map to turns. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from assayer.llm.batches import top_level_col, with_struct_fields
from assayer.operators.frames import unique_column_name
from assayer.operators.lookups import lookup_join

MAX_PATH_DEPTH = 5


def _get_field(value: Column, path: str, data_type: str = "variant") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _text(value: Column) -> Column:
    """Convert a variant to text, concatenating lists of content parts. Null becomes an empty string."""
    parts = transform(
        value.try_cast("array<variant>"),
        lambda part: when(schema_of_variant(part) == "STRING", part)
        .otherwise(_get_field(part, "text"))
        .cast("string"),
    )
    return coalesce(array_join(parts, ""), value.try_cast("string"), lit(""))


def _build_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class SingleTurn:
    """Maps the text at ``path`` to one ``role`` turn. Any text at ``addition`` is appended after a blank line."""

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        text = _text(_get_field(record, self.path))
        if self.addition:
            text = concat_ws(
                "\n\n",
                text,
                array_remove(array(_text(_get_field(record, self.addition))), ""),
            )
        is_present = _get_field(record, self.path, "string").isNotNull()
        return array_repeat(_build_turn(lit(self.role), text), is_present.cast("int"))


@dataclass(frozen=True)
class Messages:
    """Maps each message in the list at ``path`` to a turn. ``roles`` renames speakers; a missing speaker is empty."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            speaker = _get_field(message, self.role, "string")
            role_cases = [
                when(speaker == source_role, target_role)
                for source_role, target_role in self.roles.items()
            ]
            return _build_turn(
                coalesce(*role_cases, speaker, lit("")),
                _text(_get_field(message, self.text)),
            )

        return transform(_get_field(record, self.path, "array<variant>"), parse_message)


Layout = Sequence[SingleTurn | Messages]

_SYSTEM = SingleTurn("system", "system", optional=True)

# Common layouts in public chat and instruction datasets. The first matching layout takes precedence.
LAYOUTS: Mapping[str, Layout] = {
    "messages": (_SYSTEM, Messages("messages", "role", "content")),
    "request": (
        Messages("request.messages", "role", "content"),
        SingleTurn("assistant", "response.content"),
    ),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "contents": (
        _SYSTEM,
        Messages("contents", "role", "parts", {"model": "assistant"}),
    ),
    "instruction": (
        _SYSTEM,
        SingleTurn("user", "instruction", "input"),
        SingleTurn("assistant", "output"),
    ),
    "instruction_context": (
        _SYSTEM,
        SingleTurn("user", "instruction", "context"),
        SingleTurn("assistant", "response"),
    ),
    "prompt": (
        _SYSTEM,
        SingleTurn("user", "prompt"),
        SingleTurn("assistant", "completion"),
    ),
    "question": (
        _SYSTEM,
        SingleTurn("user", "question"),
        SingleTurn("assistant", "answer"),
    ),
}


def extract_field_paths(record: Column, max_depth: int = MAX_PATH_DEPTH) -> Column:
    """Return the sorted paths of a variant's non-null values, such as ``messages[].role``, up to ``max_depth``."""

    def build_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        fields = map_entries(parent.value.try_cast("map<string, variant>"))
        elements = parent.value.try_cast("array<variant>")
        children = coalesce(
            transform(
                fields,
                lambda entry: build_node(
                    concat_ws(".", parent.path, entry.key), entry.value
                ),
            ),
            transform(
                elements,
                lambda element: build_node(
                    concat_ws("", parent.path, lit("[]")), element
                ),
            ),
            array(),
        )
        return F.filter(children, lambda child: ~is_variant_null(child.value))

    def visit_level(state: Column, _: Column) -> Column:
        paths = array_union(state.paths, transform(state.level, lambda node: node.path))
        return struct(
            flatten(transform(state.level, get_children)).alias("level"),
            paths.alias("paths"),
        )

    root_state = struct(
        get_children(build_node(lit(None).cast("string"), record)), array()
    )
    initial_state = root_state.cast(
        "struct<level: array<struct<path: string, value: variant>>, paths: array<string>>"
    )
    return aggregate(
        lit(list(range(max_depth))),
        initial_state,
        visit_level,
        lambda state: sort_array(state.paths),
    )


def collect_turns(
    df: DataFrame,
    key_col: str = "conv_id",
    position_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Aggregate one row per turn into one row per conversation, with the key column and a ``turns`` array.

    Turns are sorted by position (nulls last), role and text. Null roles and texts become empty strings, duplicates
    are preserved, and rows with a null key form one conversation. Each conversation must fit in a single task.
    """
    turn_fields = [
        coalesce(top_level_col(name).cast("string"), lit(""))
        for name in (role_col, text_col)
    ]
    sortable_turn = struct(
        top_level_col(position_col).isNull(),
        top_level_col(position_col).alias("position"),
        _build_turn(*turn_fields).alias("turn"),
    )
    return df.groupBy(top_level_col(key_col)).agg(
        sort_array(collect_list(sortable_turn))["turn"].alias("turns")
    )


def _parsed(df: DataFrame, record_col: str) -> Column:
    is_json = isinstance(
        df.select(top_level_col(record_col)).schema[0].dataType, StringType
    )
    return try_parse_json(
        top_level_col(record_col) if is_json else to_json(top_level_col(record_col))
    )


def _required_paths(layout: Layout) -> list[str]:
    return [path for part in layout for path in part.required_paths()]


def _extract_paths_for_layouts(record: Column, layouts: Mapping[str, Layout]) -> Column:
    """Extract the record's field paths to a depth that covers every layout's required paths."""
    depths = [
        1 + path.count(".") + path.count("[]")
        for layout in layouts.values()
        for path in _required_paths(layout)
    ]
    return extract_field_paths(record, max(MAX_PATH_DEPTH, *depths))


def summarise_schemas(
    df: DataFrame, record_col: str = "record", layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Return one row per schema ``fingerprint``, with its ``paths``, ``records`` count and matching ``layout``.

    A null layout indicates a schema that still needs a layout definition.
    """
    paths_df = df.select(
        _extract_paths_for_layouts(_parsed(df, record_col), layouts).alias("paths")
    )
    layout_cases = [
        when(array_size(array_except(lit(_required_paths(layout)), "paths")) == 0, name)
        for name, layout in layouts.items()
    ]
    counts_df = paths_df.groupBy("paths").agg(count("*").alias("records"))
    return counts_df.select(
        xxhash64("paths").alias("fingerprint"),
        "*",
        coalesce(*layout_cases).alias("layout"),
    )


def with_turns(
    df: DataFrame, record_col: str = "record", layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` from a column of JSON strings, structs or variants.

    Fields not referenced by any layout are ignored, and null fields are treated as missing. Records that are null,
    are invalid JSON or match no layout are kept, with a null layout and null turns.
    """
    layout_lookup_df = (
        summarise_schemas(df, record_col, layouts)
        .filter("layout IS NOT NULL")
        .select("fingerprint", "layout")
    )
    parsed_col = unique_column_name(df, "_parsed")
    fingerprint = xxhash64(_extract_paths_for_layouts(col(parsed_col), layouts)).alias(
        "fingerprint"
    )
    fingerprinted_df = with_struct_fields(
        df.withColumn(parsed_col, _parsed(df, record_col)).drop("layout"),
        struct(fingerprint),
    )
    turn_cases = [
        when(
            col("layout") == name,
            concat(*[part.turns(col(parsed_col)) for part in layout]),
        )
        for name, layout in layouts.items()
    ]
    joined_df = lookup_join(fingerprinted_df, layout_lookup_df, ["fingerprint"], "left")
    return with_struct_fields(
        joined_df, struct(coalesce(*turn_cases).alias("turns"))
    ).drop(parsed_col)
