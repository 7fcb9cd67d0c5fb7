"""Impute, round and scale numeric columns. Statistics are inlined as literals to avoid shuffling rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from assayer.functions.numbers import finite_or_null, non_negative
from assayer.isolation import run_concurrently
from assayer.operators.moments import compute_column_moments
from assayer.operators.quantiles import compute_column_quantiles
from assayer.tables import Table

MEDIAN = "median"
MEAN = "mean"


def fill_missing(table: Table, strategies: Mapping[str, str | float]) -> DataFrame:
    """Impute nulls, NaN and infinities with the column's exact :data:`MEDIAN`, its :data:`MEAN`, or a constant.

    ``filled_count`` is the number of values imputed in each row. A column with no finite values
    has no median or mean, and stays null.
    """
    column_strategies = {
        table.column(name).require_numeric(): strategy
        for name, strategy in strategies.items()
    }
    medians, moments = run_concurrently(
        table.spark,
        lambda: compute_column_quantiles(
            [
                column
                for column, strategy in column_strategies.items()
                if strategy == MEDIAN
            ],
            [0.5],
        ),
        lambda: compute_column_moments(
            [
                column
                for column, strategy in column_strategies.items()
                if strategy == MEAN
            ]
        ),
    )
    statistics = {column: median for column, (median,) in medians.items()}
    statistics |= {
        column: column_moments.mean for column, column_moments in moments.items()
    }
    fill_values = {
        column: (
            lit(statistics.get(column)).cast("double")
            if strategy in (MEDIAN, MEAN)
            else lit(strategy)
        )
        for column, strategy in column_strategies.items()
    }
    filled = {
        column.name: coalesce(finite_or_null(column.value), fill_value)
        for column, fill_value in fill_values.items()
    }
    was_filled = [
        finite_or_null(column.value).isNull() & fill_value.isNotNull()
        for column, fill_value in fill_values.items()
    ]
    return table.frame.withColumns({**filled, "filled_count": _count_true(was_filled)})


def round_non_negative(table: Table, decimal_places: Mapping[str, int]) -> DataFrame:
    """Replace negative and non-finite values with null, and round the rest half up.

    ``replaced_count`` is the number of values set to null in each row.
    """
    values = {
        name: table.column(name).require_numeric().value for name in decimal_places
    }
    rounded = {
        name: F.round(non_negative(value), decimal_places[name])
        for name, value in values.items()
    }
    was_replaced = [
        value.isNotNull() & non_negative(value).isNull() for value in values.values()
    ]
    return table.frame.withColumns(
        {**rounded, "replaced_count": _count_true(was_replaced)}
    )


def scaled_columns(table: Table, prefixes: Mapping[str, str]) -> dict[str, Column]:
    """Build ``<prefix>_minmax`` (scaled from 0 to 1) and ``<prefix>_z`` (z-score) expressions for each column.

    The scaling is fitted on ``table``, but the expressions apply to any DataFrame that has these columns.
    """
    scaled = {}
    for column, moments in compute_column_moments(
        [column.require_numeric() for column in table.columns(*prefixes)]
    ).items():
        scaled[f"{prefixes[column.name]}_minmax"] = moments.place_in_range(column.value)
        scaled[f"{prefixes[column.name]}_z"] = moments.z_score(column.value)
    return scaled


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum(condition.cast("int") for condition in conditions)
