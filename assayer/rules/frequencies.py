"""Value frequency checks. Counts are partially aggregated before the shuffle, so frequent values do not cause skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, count, expr, lit, try_divide

from assayer.functions.numbers import Bounds
from assayer.functions.verdicts import status
from assayer.isolation import map_concurrently
from assayer.operators.cells import (
    COLUMN_NO,
    with_column_names,
    melt,
    pad_missing_columns,
)
from assayer.operators.distinct import compute_column_statistics
from assayer.operators.frames import union_all
from assayer.operators.lookups import lookup_join
from assayer.rules.lists import ApprovedValues, build_membership_check
from assayer.rules.rows import RowCheck
from assayer.tables import TableColumn, group_by_key


def find_duplicate_values(columns: Sequence[TableColumn]) -> DataFrame:
    """Return each duplicated non-null ``value`` with its ``occurrences``. The columns must share a data type."""
    counts_df = (
        melt(columns)
        .filter("value IS NOT NULL")
        .groupBy(COLUMN_NO, "value")
        .agg(count("*").alias("occurrences"))
    )
    return counts_df.filter("occurrences > 1")


def unique(column: TableColumn) -> RowCheck:
    """Build a check that fails every row with a duplicated non-null value, including the first occurrence."""
    return build_membership_check(
        column, find_duplicate_values([column]), fail_if_found=True
    )


def find_duplicate_rows(columns: Sequence[TableColumn]) -> DataFrame:
    """Return every row whose value is duplicated within its column, with the number of ``occurrences``."""

    def find_duplicates_for_type(same_type_columns: Sequence[TableColumn]) -> DataFrame:
        cells_df = melt(same_type_columns, with_row_key=True).filter(
            "value IS NOT NULL"
        )
        duplicates_df = lookup_join(
            cells_df, find_duplicate_values(same_type_columns), [COLUMN_NO, "value"]
        )
        return with_column_names(
            duplicates_df.selectExpr(
                COLUMN_NO, "row_key", "string(value) AS failed_value", "occurrences"
            ),
            same_type_columns,
        )

    columns_by_type = group_by_key(columns, lambda column: column.data_type)
    return union_all(
        map_concurrently(
            columns[0].table.spark, columns_by_type.values(), find_duplicates_for_type
        )
    )


def compute_distinct_counts(columns: Sequence[TableColumn]) -> DataFrame:
    """Compute each column's ``row_count``, exact ``distinct_count`` and distinct ratio (``observed``)."""
    counts_df = compute_column_statistics(columns).selectExpr(
        COLUMN_NO, "value_count + null_count AS row_count", "distinct_count"
    )
    return counts_df.withColumn("observed", try_divide("distinct_count", "row_count"))


def check_unique_proportions(column_bounds: Mapping[TableColumn, Bounds]) -> DataFrame:
    """Check that each column's distinct ratio is within its bounds. An empty table fails."""
    observed = col("observed")
    in_bounds = array(
        *[~bounds.outside(observed) for bounds in column_bounds.values()]
    )[col(COLUMN_NO)]
    return with_column_names(
        compute_distinct_counts(list(column_bounds)).select(
            "*", status(observed.isNotNull() & in_bounds)
        ),
        list(column_bounds),
    )


def check_most_common_values(
    columns: Sequence[TableColumn], approved: ApprovedValues
) -> DataFrame:
    """Return the modes of each ``column_no`` with their ``row_count``. A column passes only if all are approved.

    A column with no non-null values yields one failing row. Every value in a column could tie, so modes are
    found by comparing against the maximum count instead of ranking the whole column in a single task.
    """
    cells_df = (
        melt([column.as_text() for column in columns])
        .filter("value IS NOT NULL")
        .withColumn("is_cell", lit(True))
    )
    approved_df = approved.entries_for(columns).select(
        COLUMN_NO, "value", lit(False).alias("is_cell")
    )
    counts_df = (
        pad_missing_columns(union_all([cells_df, approved_df]), columns)
        .groupBy(COLUMN_NO, col("value").alias("common_value"))
        .agg(
            expr("count_if(is_cell) AS row_count"),
            expr("count_if(NOT is_cell) > 0 AS is_approved"),
        )
        .filter("row_count > 0 OR common_value IS NULL")
    )
    max_counts_df = counts_df.groupBy(COLUMN_NO).agg(
        expr("max(struct(row_count AS rows, NOT is_approved AS any_unapproved)) AS top")
    )
    modes_df = counts_df.join(broadcast(max_counts_df), COLUMN_NO).filter(
        "row_count = top.rows"
    )
    return modes_df.select(
        COLUMN_NO,
        "common_value",
        "row_count",
        "is_approved",
        status(~col("top.any_unapproved")),
    )
