"""Kullback-Leibler (KL) divergence: the sum of p*ln(p/q) over observed proportions p and expected proportions q."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    expr,
    lit,
    ln,
    transform,
    when,
    zip_with,
)

from assayer.functions.numbers import is_finite
from assayer.functions.verdicts import status
from assayer.operators.cells import COLUMN_NO, with_column_names, melt
from assayer.operators.frames import create_local_dataframe, union_all
from assayer.rules.lists import ApprovedValues
from assayer.tables import Table, TableColumn


def compute_kl_divergence(
    columns: Sequence[TableColumn], expected: ApprovedValues
) -> DataFrame:
    """Compute ``value_count``, ``unplanned_rows`` and the KL ``divergence`` from ``expected`` per ``column_no``.

    Each list's expected proportions are normalised to sum to 1. The divergence is null if the column has no
    non-null values, or if a value has no expected proportion, which would make it infinite.
    """
    cells_df = melt([column.as_text() for column in columns]).filter(
        "value IS NOT NULL"
    )
    expected_df = expected.entries_for(columns).select(
        COLUMN_NO, "value", "expected_share"
    )
    by_value = union_all([cells_df, expected_df]).groupBy(COLUMN_NO, "value")
    by_column = by_value.agg(
        expr("count_if(expected_share IS NULL) AS rows"),
        expr("sum(expected_share) AS share"),
    ).groupBy(COLUMN_NO)
    # Both normalising totals factor out of the logarithm, so a single pass over the values is enough.
    totals_df = by_column.agg(
        expr("sum(rows) AS value_count"),
        expr("sum(IF(share IS NULL, rows, 0)) AS unplanned_rows"),
        expr(
            "try_divide(sum(rows * ln(rows / share)), sum(rows)) - ln(sum(rows) / sum(share)) AS divergence"
        ),
    )
    return totals_df.withColumn(
        "divergence",
        expr(
            "IF(value_count > 0 AND unplanned_rows = 0, greatest(divergence, 0D), NULL)"
        ),
    )


def check_expected_distribution(
    tables: Sequence[Table], approved: ApprovedValues, limit: float
) -> DataFrame:
    """Check that :func:`compute_kl_divergence` is below ``limit`` for each string column with an expected distribution."""
    expected = approved.planned()
    columns = expected.text_columns(tables)
    if columns:
        divergence_df = with_column_names(
            compute_kl_divergence(columns, expected), columns
        )
    else:
        schema = "table_name string, column_name string, value_count bigint, unplanned_rows bigint, divergence double"
        divergence_df = create_local_dataframe(tables[0].spark, [], schema)
    return divergence_df.select("*", status(col("divergence") < limit))


def check_drift(
    df: DataFrame,
    value: Column,
    cut_points: Sequence[float],
    is_baseline: Column,
    groups: Sequence[str | Column],
    limit: float,
) -> DataFrame:
    """Check each non-baseline group for drift, measured as KL divergence from the baseline distribution.

    Finite values are binned at ``cut_points``; a value on a boundary belongs to the higher bin. Baseline counts
    use add-one (Laplace) smoothing so that an empty baseline bin does not make the divergence infinite.
    """
    finite_df = df.filter(is_finite(value))
    edges = [float("-inf"), *cut_points, float("inf")]
    bin_counts = array(
        *[count_if((value >= low) & (value < high)) for low, high in pairwise(edges)]
    ).alias("bins")

    baseline_counts = finite_df.filter(is_baseline).select(bin_counts).first().bins
    expected = lit(
        [
            (count + 1) / (sum(baseline_counts) + len(baseline_counts))
            for count in baseline_counts
        ]
    )

    observed = transform("bins", lambda count: count / col("value_count"))
    terms = zip_with(
        observed, expected, lambda p, q: when(p > 0, p * ln(p / q)).otherwise(0.0)
    )
    return (
        finite_df.filter(~is_baseline)
        .groupBy(*groups)
        .agg(F.count("*").alias("value_count"), bin_counts)
        .withColumn(
            "divergence", aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        )
        .select("*", status(col("divergence") < limit))
        .drop("bins")
    )
