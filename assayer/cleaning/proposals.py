"""Propose at most one cleaning action per column by profiling its values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    every,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from assayer.functions.parsing import ISO_DATE_PATTERN, ISO_DATE_FORMAT, anchor_pattern
from assayer.functions.sql_text import quote_text, quote_name_if_needed
from assayer.isolation import run_concurrently
from assayer.operators.cells import (
    COLUMN_NO,
    LABEL_COLUMNS,
    collect_by_column,
    melt,
    collect_column_aggregates,
)
from assayer.operators.frames import create_local_dataframe
from assayer.operators.quantiles import compute_column_quantiles
from assayer.profiling.types import TYPE_MATCH_THRESHOLD
from assayer.tables import TableColumn

CODE_SUFFIXES = ("_ref", "_code")
ID_SUFFIX = "_id"

# Fallback median literal for a column with no finite values.
_NAN = "'NaN'"


class CleaningAction(NamedTuple):
    name: str = "none"
    affected_rows: int = 0
    expression: str | None = None


def propose_cleaning(columns: Sequence[TableColumn]) -> DataFrame:
    """Return one row per column with the proposed ``action``, ``affected_rows`` and a valid ``cleaning_expression``.

    String columns get the first matching action: to_date (nearly all values are dates), upper_trim (a mixed-case
    business key or code), lower_trim (values that differ only in case) or trim. Numeric columns other than IDs get
    fill_median if they contain nulls.
    """
    spark = columns[0].table.spark
    text_columns = [column for column in columns if column.is_text]
    numeric_columns = [
        column
        for column in columns
        if column.is_numeric and not column.name.endswith(ID_SUFFIX)
    ]
    text_actions, numeric_actions = run_concurrently(
        spark,
        lambda: _propose_text_actions(text_columns),
        lambda: _propose_numeric_actions(numeric_columns),
    )
    actions = text_actions | numeric_actions
    return create_local_dataframe(
        spark,
        [(*column.label, *actions.get(column, CleaningAction())) for column in columns],
        "table_name string, column_name string, action string, affected_rows bigint, cleaning_expression string",
    )


def preserve_approved_spellings(
    proposals_df: DataFrame, approved_df: DataFrame
) -> DataFrame:
    """Adjust the proposals so that none changes the spelling of an ``approved_value``.

    For a column with approved values, convert to the case they all share, or only trim if they have no common case.
    """
    value = col("approved_value")
    case_checks = [
        when(every(call_function(case, value) == value), case)
        for case in ("upper", "lower")
    ]
    approved_case_df = approved_df.groupBy(*LABEL_COLUMNS).agg(
        coalesce(*case_checks, lit("")).alias("approved_case")
    )
    adjusted_expr = regexp_replace(
        "cleaning_expression", lit(r"\A(?:upper|lower)"), col("approved_case")
    )
    joined_df = proposals_df.join(approved_case_df, list(LABEL_COLUMNS), "left")
    return joined_df.select(
        *LABEL_COLUMNS,
        coalesce(adjusted_expr, "cleaning_expression").alias("cleaning_expression"),
    )


def _build_text_metrics(column: TableColumn) -> dict[str, str]:
    column_sql = column.sql
    trimmed_sql = f"trim({column.sql})"
    is_iso_date = f"octet_length({trimmed_sql}) = 10 AND {trimmed_sql} RLIKE {quote_text(anchor_pattern(f'(?!0000){ISO_DATE_PATTERN}'))}"
    return {
        "texts": f"count({column_sql})",
        "days": f"count(IF({is_iso_date}, try_cast({column_sql} AS DATE), NULL))",
        "padded": f"count_if({trimmed_sql} != {column_sql})",
        "not_lower": f"count_if(lower({trimmed_sql}) != {column_sql})",
        "not_upper": (
            f"count_if(upper({trimmed_sql}) != {column_sql})"
            if column.name.endswith(CODE_SUFFIXES)
            else "0L"
        ),
    }


def _propose_text_actions(
    columns: Sequence[TableColumn],
) -> dict[TableColumn, CleaningAction]:
    metrics = collect_column_aggregates(columns, _build_text_metrics)
    date_columns = {
        column
        for column, row in metrics.items()
        if row.texts and row.days / row.texts >= TYPE_MATCH_THRESHOLD
    }
    remaining_columns = [
        column
        for column, row in metrics.items()
        if column not in date_columns and not row.not_upper
    ]
    case_variant_columns = _find_columns_with_case_variants(
        [column for column in remaining_columns if metrics[column].not_lower]
    )

    actions = {}
    for column, row in metrics.items():
        trimmed_sql = f"trim({quote_name_if_needed(column.name)})"
        if column in date_columns:
            actions[column] = CleaningAction(
                "to_date", row.texts, f"try_to_date({trimmed_sql}, '{ISO_DATE_FORMAT}')"
            )
        elif row.not_upper:
            actions[column] = CleaningAction(
                "upper_trim", row.not_upper, f"upper({trimmed_sql})"
            )
        elif column in case_variant_columns:
            actions[column] = CleaningAction(
                "lower_trim", row.not_lower, f"lower({trimmed_sql})"
            )
        elif row.padded:
            actions[column] = CleaningAction("trim", row.padded, trimmed_sql)
    return actions


def _find_columns_with_case_variants(
    columns: Sequence[TableColumn],
) -> set[TableColumn]:
    """Return the columns containing trimmed values that differ only in case."""
    if not columns:
        return set()
    cells_df = (
        melt(columns).filter("value IS NOT NULL").withColumn("value", trim("value"))
    )
    variants_df = cells_df.groupBy(COLUMN_NO, lower("value")).agg(
        (F.min(xxhash64("value")) != F.max(xxhash64("value"))).alias("varies")
    )
    return set(
        collect_by_column(
            variants_df.filter("varies").select(COLUMN_NO).distinct(), columns
        )
    )


def _propose_numeric_actions(
    columns: Sequence[TableColumn],
) -> dict[TableColumn, CleaningAction]:
    counts = collect_column_aggregates(
        columns, lambda column: {"rows": "count(*)", "filled": f"count({column.sql})"}
    )
    null_counts = {
        column: row.rows - row.filled
        for column, row in counts.items()
        if 0 < row.filled < row.rows
    }
    medians = {
        column: _format_median_literal(median, column)
        for column, (median,) in compute_column_quantiles(
            list(null_counts), [0.5]
        ).items()
    }
    return {
        column: CleaningAction(
            "fill_median",
            null_count,
            f"coalesce({quote_name_if_needed(column.name)}, {medians.get(column, _NAN)})",
        )
        for column, null_count in null_counts.items()
    }


def _format_median_literal(median: float, column: TableColumn) -> str:
    """Format the median as a SQL literal that widens the column's type as little as possible."""
    if isinstance(column.data_type, DecimalType):
        median = round(median, column.data_type.scale + 1)
    return repr(median).removesuffix(".0")
