"""Column profiles: counts, min/max values, distinct counts and sample values."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index, when
from pyspark.sql.types import LongType

from assayer.functions.sql_text import quote_text
from assayer.isolation import map_concurrently
from assayer.operators.cells import (
    COLUMN_NO,
    with_column_names,
    aggregate_columns,
    lookup_by_column_no,
    collect_column_aggregates,
)
from assayer.operators.distinct import compute_column_statistics, estimate_distinct
from assayer.tables import TableColumn, group_by_key


def compute_exact_profile(columns: Sequence[TableColumn]) -> DataFrame:
    """Return one row per column with its counts and numeric or text min/max, truncating timestamps to seconds.

    Nested columns only get ``value_count`` and ``null_count``; pass their fields for a full profile.
    """
    scalar_columns = [
        _non_null_indicator(column) if column.is_nested else column
        for column in columns
    ]
    is_numeric = lookup_by_column_no(column.is_numeric for column in columns)
    is_text = lookup_by_column_no(column.is_text for column in columns)
    is_temporal = lookup_by_column_no(column.is_temporal for column in columns)
    bounds = {"min": col("lowest"), "max": col("highest")}
    profile_df = compute_column_statistics(scalar_columns).select(
        COLUMN_NO,
        "value_count",
        "null_count",
        when(
            lookup_by_column_no(not column.is_nested for column in columns),
            col("distinct_count"),
        ).alias("distinct_count"),
        *[
            when(is_numeric, bound.cast("double")).alias(f"{name}_number")
            for name, bound in bounds.items()
        ],
        *[
            when(is_text, bound)
            .when(is_temporal, substring_index(bound, ".", 1))
            .alias(f"{name}_text")
            for name, bound in bounds.items()
        ],
    )
    return with_column_names(profile_df, columns)


def _non_null_indicator(column: TableColumn) -> TableColumn:
    return column.derive(f"IF({column.sql} IS NULL, NULL, 1L)", LongType())


def compute_approximate_profile(columns: Sequence[TableColumn]) -> DataFrame:
    """Return one row per column with exact counts and a ``distinct_estimate`` within 5%, without shuffling values."""
    return with_column_names(estimate_distinct(columns), columns)


def sample_values(columns: Sequence[TableColumn]) -> DataFrame:
    """Return a ``sample_values`` string array per ``column_no``: the minimum, an intermediate value and the maximum.

    The extremes are the most informative, as they tend to expose padding, placeholders and implausible numbers.
    The intermediate value is chosen deterministically by hash. A column is scanned a second time only if that
    value equals its minimum or maximum, and nothing is shuffled.
    """

    def build_candidate_aggregates(column: TableColumn) -> dict[str, str]:
        max_hash_value = f"max_by({column.sql}, xxhash64({column.sql})) FILTER (WHERE {column.sql} IS NOT NULL)"
        return {
            "texts": f"array(min({column.sql}), {max_hash_value}, max({column.sql}))::ARRAY<STRING>"
        }

    # Spark skips codegen for aggregations with string buffers, so aggregate non-text columns separately.
    column_groups = group_by_key(columns, lambda column: column.is_text).values()
    candidates = ChainMap(
        *map_concurrently(
            columns[0].table.spark,
            column_groups,
            lambda group: collect_column_aggregates(group, build_candidate_aggregates),
        )
    )

    def build_sample_aggregates(column: TableColumn) -> dict[str, str]:
        low, middle, high = (
            _literal(text, column) for text in candidates[column].texts
        )
        if middle in (low, high) and low != high:
            middle = f"min({column.sql}) FILTER (WHERE {column.sql} > {low})"
        distinct_values = f"array_distinct(array_compact(array({low}, {middle}, {high})::ARRAY<STRING>))"
        return {"sample_values": distinct_values, "table_rows": "count(*)"}

    return aggregate_columns(columns, build_sample_aggregates).drop("table_rows")


def _literal(text: str | None, column: TableColumn) -> str:
    return (
        "NULL"
        if text is None
        else f"CAST({quote_text(text)} AS {column.data_type.simpleString()})"
    )
