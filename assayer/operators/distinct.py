"""Distinct counts: exact from pre-aggregated values, or approximate from HyperLogLog sketches."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    expr,
    lit,
    shiftright,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, LongType

from assayer.functions.numbers import finite_or_null
from assayer.operators.cells import COLUMN_NO, melt_numbered, pad_missing_columns
from assayer.operators.frames import union_all
from assayer.session import get_shuffle_partitions
from assayer.tables import TableColumn, group_by_key

# A sketch with 2^14 registers has a standard error of 0.8%, so a 5% error is six standard errors.
SKETCH_BITS = 14

_WORD_BITS = 6


def bitmap_bucket(value: Column) -> Column:
    """Return a grouping key shared by 64 consecutive integers. This greatly reduces shuffle size for dense ids."""
    return shiftright(value, _WORD_BITS)


def bitmap_distinct_count(value: Column) -> Column:
    """Return an aggregate that counts the distinct integers in one :func:`bitmap_bucket`, using one bit per value."""
    bit_position = value.bitwiseAND(2**_WORD_BITS - 1).cast("int")
    return bit_count(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_position))
    )


def compute_column_statistics(columns: Sequence[TableColumn]) -> DataFrame:
    """Compute exact ``value_count``, ``null_count``, ``distinct_count``, ``lowest`` and ``highest`` per ``column_no``.

    NaN counts as one value and -0.0 equals 0.0. The minimum and maximum are strings; they ignore NaN and infinities,
    and are null for nested columns. All columns of the same type share one shuffle, even across tables.
    """
    by_type = group_by_key(
        enumerate(map(_to_groupable, columns)), lambda pair: pair[1].data_type
    )
    stats_df = union_all(
        _aggregate_cell_statistics(melt_numbered(group), group[0][1])
        for group in by_type.values()
    )
    counts = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("value_count", "null_count", "distinct_count")
    ]
    bounds = [F.max(name).alias(name) for name in ("lowest", "highest")]
    return (
        pad_missing_columns(stats_df, columns).groupBy(COLUMN_NO).agg(*counts, *bounds)
    )


def estimate_distinct(
    columns: Sequence[TableColumn], sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Compute a ``distinct_estimate`` and the exact ``value_count`` and ``null_count`` per ``column_no``.

    Each task emits one sketch per column. Sketches are merged in two stages, so no single task merges them all.
    """
    sketch_dfs = []
    for table, table_columns in group_by_key(
        enumerate(columns), lambda pair: pair[1].table
    ).items():
        hashes = [
            f"IF({column.sql} IS NULL, NULL, xxhash64({column.sql})) AS hash_{index}"
            for index, column in table_columns
        ]
        stat_exprs = [
            f"struct({index} AS {COLUMN_NO}, count(*) AS rows, count(hash_{index}) AS filled, "
            f"hll_sketch_agg(hash_{index}, {sketch_bits}) AS sketch)"
            for index, _ in table_columns
        ]
        bucket_sql = (
            f"spark_partition_id() % {get_shuffle_partitions(table.spark)} AS lot"
        )
        by_bucket = table.frame.selectExpr(bucket_sql, *hashes).groupBy("lot")
        sketch_dfs.append(
            by_bucket.agg(
                expr(f"array({', '.join(stat_exprs)}) AS figures")
            ).selectExpr("inline(figures)")
        )
    return (
        pad_missing_columns(union_all(sketch_dfs), columns)
        .groupBy(COLUMN_NO)
        .agg(
            expr("zeroifnull(sum(filled)) AS value_count"),
            expr("zeroifnull(sum(rows - filled)) AS null_count"),
            expr(
                "least(hll_sketch_estimate(hll_union_agg(sketch)), zeroifnull(sum(filled))) AS distinct_estimate"
            ),
        )
    )


def _to_groupable(column: TableColumn) -> TableColumn:
    """Cast integral types to bigint, and variants, which Spark cannot group by, to string."""
    if isinstance(column.data_type, IntegralType):
        return column.derive(f"CAST({column.sql} AS BIGINT)", LongType())
    return (
        column.as_text() if re.search(r"\bvariant\b(?!:)", column.type_name) else column
    )


def _aggregate_cell_statistics(cells: DataFrame, column: TableColumn) -> DataFrame:
    value = col("value")
    row_count = count("*").alias("rows")
    if column.data_type == LongType():
        stat_exprs = [
            bitmap_distinct_count(value).alias("different"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        ]
        counts_df = cells.groupBy(COLUMN_NO, bitmap_bucket(value)).agg(
            row_count, *stat_exprs
        )
    else:
        orderable = (
            lit(None).cast("int")
            if column.is_nested
            else finite_or_null(value) if column.is_numeric else value
        )
        stat_exprs = {
            "different": when(value.isNotNull(), 1),
            "low": orderable,
            "high": orderable,
        }
        counts_df = (
            cells.groupBy(COLUMN_NO, value).agg(row_count).withColumns(stat_exprs)
        )
    return counts_df.groupBy(COLUMN_NO).agg(
        expr("sum(IF(different IS NULL, 0, rows)) AS value_count"),
        expr("sum(IF(different IS NULL, rows, 0)) AS null_count"),
        expr("sum(different) AS distinct_count"),
        expr("string(min(low)) AS lowest"),
        expr("string(max(high)) AS highest"),
    )
