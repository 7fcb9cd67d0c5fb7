"""Exact quantiles for datasets of any size.

For n sorted finite values indexed from 0, quantile p is the value at position (n-1)*p, linearly
interpolated between the adjacent ranks. Spark's built-in ``percentile`` is avoided because it holds
all distinct values of a group in the memory of a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, ln, signum
from pyspark.sql.types import DoubleType

from assayer.functions.numbers import is_finite
from assayer.functions.sql_text import to_double_literal
from assayer.operators.cells import COLUMN_NO, melt, lookup_by_column_no
from assayer.operators.histograms import resolve_with_histograms
from assayer.tables import TableColumn

QUARTILES = (0.25, 0.75)

BINS_PER_DOUBLING = 256
BINS_PER_REFINEMENT = 16_384


def compute_group_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, probabilities: Sequence[float]
) -> DataFrame:
    """Return one row with a ``quantiles`` array per group that has finite values. Scales to any number of groups."""
    fractions = _to_fractions(probabilities)
    quantile_exprs = []
    for fraction in fractions:
        position = _position_sql(fraction)
        lower, upper = (
            f"min(IF(upto > {round_fn}({position}), low, NULL))"
            for round_fn in ("floor", "ceil")
        )
        quantile_exprs.append(
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
        )

    def resolve_quantiles(bins_df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*keys)
        rank_columns = {
            "upto": F.sum("rows").over(group_window.orderBy("low")),
            "total": F.sum("rows").over(group_window),
        }
        grouped_bins = (
            bins_df.withColumns(rank_columns)
            .filter(_is_target_bin_sql(fractions))
            .groupBy(*keys, "total")
        )
        return grouped_bins.agg(
            expr(f"array({', '.join(quantile_exprs)}) AS quantiles"),
            expr("collect_list(bin) FILTER (WHERE low < high) AS unclear"),
        ).drop("total")

    return resolve_with_histograms(df, keys, value, resolve_quantiles)


@dataclass(frozen=True)
class _Bin:
    """A histogram bin from ``low`` to ``high``; ``places`` holds its ranks among the column's ``total`` values."""

    column: TableColumn
    low: float
    high: float
    places: range
    total: int


def compute_column_quantiles(
    columns: Sequence[TableColumn], probabilities: Sequence[float], exact: bool = True
) -> dict[TableColumn, list[float]]:
    """Compute the quantiles of each column, omitting columns with no finite values.

    An initial histogram locates the bins containing the target ranks, which are then refined until
    each holds a single distinct value. This takes two to four scans for all columns combined, and
    only bin counts are shuffled. With ``exact=False`` only the first scan runs; the results are
    within 0.3% and still deterministic.
    """
    fractions = _to_fractions(probabilities)
    bins = (
        _build_initial_bins(list(dict.fromkeys(columns)), fractions) if columns else []
    )
    while exact and (
        unresolved_bins := [bin_ for bin_ in bins if bin_.low < bin_.high]
    ):
        bins = [bin_ for bin_ in bins if bin_.low == bin_.high] + _refine_bins(
            unresolved_bins, fractions
        )

    def interpolate(column_bins: list[_Bin], fraction: Fraction) -> float:
        position = (column_bins[0].total - 1) * fraction
        lower = next(
            bin_.low for bin_ in column_bins if math.floor(position) in bin_.places
        )
        upper = next(
            bin_.low for bin_ in column_bins if math.ceil(position) in bin_.places
        )
        return lower + (upper - lower) * float(position % 1)

    bins_by_column = {
        column: [bin_ for bin_ in bins if bin_.column == column] for column in columns
    }
    return {
        column: [interpolate(column_bins, fraction) for fraction in fractions]
        for column, column_bins in bins_by_column.items()
        if column_bins
    }


def _build_initial_bins(
    columns: Sequence[TableColumn], fractions: Sequence[Fraction]
) -> list[_Bin]:
    """Build log-scale bins, which do not require knowing the value range in advance."""
    cells_df = melt([column.as_double() for column in columns]).filter(
        is_finite(col("value"))
    )
    bin_keys = [
        signum("value"),
        floor(ln(F.abs("value")) * (BINS_PER_DOUBLING / math.log(2))),
    ]
    total_count = expr(f"sum(rows) OVER (PARTITION BY {COLUMN_NO})")
    return _collect_target_bins(
        cells_df, bin_keys, lit(0), total_count, columns, fractions
    )


def _refine_bins(bins: Sequence[_Bin], fractions: Sequence[Fraction]) -> list[_Bin]:
    """Split each bin into equal-width sub-bins and return those containing a target rank."""
    masked_columns = []
    for bin_ in bins:
        value_sql = bin_.column.as_double().sql
        masked_sql = f"IF({value_sql} BETWEEN {to_double_literal(bin_.low)} AND {to_double_literal(bin_.high)}, {value_sql}, NULL)"
        masked_columns.append(bin_.column.derive(masked_sql, DoubleType()))
    low = lookup_by_column_no(to_double_literal(bin_.low) for bin_ in bins)
    width = lookup_by_column_no(
        to_double_literal(bin_.high - bin_.low) for bin_ in bins
    )
    return _collect_target_bins(
        melt(masked_columns).filter("value IS NOT NULL"),
        [floor((col("value") - low) / width * BINS_PER_REFINEMENT)],
        lookup_by_column_no(f"{bin_.places.start}L" for bin_ in bins),
        lookup_by_column_no(f"{bin_.total}L" for bin_ in bins),
        [bin_.column for bin_ in bins],
        fractions,
    )


def _collect_target_bins(
    cells_df: DataFrame,
    bin_keys: Sequence[Column],
    rank_offset: Column,
    total_count: Column,
    columns: Sequence[TableColumn],
    fractions: Sequence[Fraction],
) -> list[_Bin]:
    """Collect the bins containing the ranks adjacent to a quantile position: at most two per column and quantile."""
    histogram_df = cells_df.groupBy(COLUMN_NO, *bin_keys).agg(
        count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    cumulative_count = rank_offset + expr(
        f"sum(rows) OVER (PARTITION BY {COLUMN_NO} ORDER BY low)"
    )
    target_rows = (
        histogram_df.withColumns({"upto": cumulative_count, "total": total_count})
        .filter(_is_target_bin_sql(fractions))
        .collect()
    )
    return [
        _Bin(
            columns[row[COLUMN_NO]],
            row.low,
            row.high,
            range(row.upto - row.rows, row.upto),
            row.total,
        )
        for row in target_rows
    ]


def _is_target_bin_sql(fractions: Sequence[Fraction]) -> str:
    """Build a SQL predicate for bins containing a target rank. A cheap pre-check avoids most decimal arithmetic."""
    return " OR ".join(
        f"IF((total - 1) * {float(fraction)}D BETWEEN upto - rows - 2 AND upto + 2, "
        f"upto > floor({_position_sql(fraction)}) AND upto - rows <= ceil({_position_sql(fraction)}), false)"
        for fraction in fractions
    )


def _to_fractions(probabilities: Sequence[float]) -> list[Fraction]:
    """Convert probabilities to fractions so integer positions stay exact: 100 * 0.07 is not 7 in floating point."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(f"Quantiles lie from 0 to 1, unlike {list(probabilities)}")
    return [Fraction(f"{probability:.15f}") for probability in probabilities]


def _position_sql(fraction: Fraction) -> str:
    return f"((total - 1) * {float(fraction):.15f}BD)"
