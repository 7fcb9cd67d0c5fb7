"""Infer each column's data type from all of its values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, trim, when
from pyspark.sql.types import NullType

from assayer.functions.parsing import (
    NUMBER_PATTERN,
    is_full_match,
    parse_boolean,
    parse_day,
    parse_timestamp,
)
from assayer.functions.sql_text import quote_text
from assayer.operators.cells import (
    COLUMN_NO,
    with_column_names,
    aggregate_columns,
    melt_numbered,
    lookup_text_by_column_no,
    pad_missing_columns,
)
from assayer.tables import TableColumn

TYPE_MATCH_THRESHOLD = 0.95
TYPE_CHECK_SCHEMA = """
    table_name string, column_name string, actual_data_type string, inferred_data_type string, is_matched boolean,
    fit_share double
"""

# Candidate types for text columns, narrowest first, each mapped to the value types it can represent.
TYPE_HIERARCHY = {
    "boolean": ["boolean"],
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "date": ["date"],
    "timestamp": ["timestamp"],
}


class Narrowing(NamedTuple):
    """A narrower type and the SQL predicate matching any ``{value}`` that it cannot represent."""

    type_name: str
    blocked_by: str


NARROWINGS = {
    "bigint": Narrowing("int", f"{{value}} NOT BETWEEN {-(2**31)} AND {2**31 - 1}"),
    "double": Narrowing(
        "bigint", f"abs({{value}}) >= {2**63}D OR {{value}} != rint({{value}})"
    ),
    "timestamp": Narrowing("date", "{value} != CAST({value} AS DATE)"),
}


def infer_value_type(text: Column) -> Column:
    """Return the narrowest type in ``TYPE_HIERARCHY`` that matches the entire text, otherwise ``string``."""
    # Checking the first character lets most strings skip regex matching.
    is_non_numeric = ~F.ascii(text).between(ord("+"), ord("9"))
    is_boolean = (octet_length(text) <= len("false")) & parse_boolean(text).isNotNull()
    return (
        when(is_non_numeric, when(is_boolean, "boolean").otherwise("string"))
        .when(is_full_match(text, "[+-]?[0-9]{1,9}"), "int")
        .when(is_full_match(text, "[+-]?[0-9]{1,18}"), "bigint")
        .when(is_full_match(text, NUMBER_PATTERN), "double")
        .when(parse_day(text).isNotNull(), "date")
        .when(parse_timestamp(text).isNotNull(), "timestamp")
        .otherwise("string")
    )


def infer_types(
    columns: Sequence[TableColumn], match_threshold: float = TYPE_MATCH_THRESHOLD
) -> DataFrame:
    """Return each column's declared and inferred type, whether they match, and the ``fit_share`` of its values.

    A text column gets the first type in ``TYPE_HIERARCHY`` that fits at least ``match_threshold`` of its non-null
    values, ignoring case and surrounding spaces. Other columns keep their type and are not scanned.
    """
    text_columns = [
        (column_no, column)
        for column_no, column in enumerate(columns)
        if column.is_text
    ]
    placeholder_columns = [(0, columns[0].derive("NULL", NullType()).as_text())]
    cells_df = (
        melt_numbered(text_columns or placeholder_columns)
        .filter("value IS NOT NULL")
        .withColumn("value", trim("value"))
    )
    counts_df = cells_df.groupBy(
        COLUMN_NO, infer_value_type(col("value")).alias("type_name")
    ).count()

    candidates = []
    for type_name, compatible_types in TYPE_HIERARCHY.items():
        match_rate = F.sum(
            when(col("type_name").isin(compatible_types), col("count"))
        ) / F.sum("count")
        candidates.append(
            when(
                match_rate >= match_threshold,
                struct(lit(type_name).alias("name"), match_rate.alias("share")),
            )
        )
    best_type_df = (
        pad_missing_columns(counts_df, columns)
        .groupBy(COLUMN_NO)
        .agg(coalesce(*candidates).alias("best"))
    )

    actual_type = lookup_text_by_column_no(column.type_name for column in columns)
    inferred_type = coalesce("best.name", actual_type)
    comparison_df = best_type_df.select(
        COLUMN_NO,
        actual_type.alias("actual_data_type"),
        inferred_type.alias("inferred_data_type"),
        (actual_type == inferred_type).alias("is_matched"),
        col("best.share").alias("fit_share"),
    )
    return with_column_names(comparison_df, columns)


def suggest_narrower_types(columns: Sequence[TableColumn]) -> DataFrame:
    """Suggest the next narrower type for bigint, double and timestamp columns where the cast is lossless.

    ``blocking_count`` is the number of values that prevent the cast. An empty or all-null column keeps its type.
    """

    def build_aggregates(column: TableColumn) -> dict[str, str]:
        actual_type = quote_text(column.zoneless_type_name)
        narrowing = NARROWINGS[column.zoneless_type_name]
        blocking_count = f"count_if({narrowing.blocked_by.format(value=column.sql)})"
        can_narrow = f"{blocking_count} = 0 AND count({column.sql}) > 0"
        return {
            "actual_data_type": actual_type,
            "inferred_data_type": f"IF({can_narrow}, {quote_text(narrowing.type_name)}, {actual_type})",
            "blocking_count": blocking_count,
        }

    candidates = [
        column for column in columns if column.zoneless_type_name in NARROWINGS
    ]
    return with_column_names(
        aggregate_columns(candidates, build_aggregates), candidates
    )
