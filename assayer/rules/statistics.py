"""Check column statistics against bounds. Only finite values are included."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
)
from pyspark.sql.types import DecimalType

from assayer.functions.numbers import (
    Bounds,
    finite_or_null,
    is_finite,
    sample_deviation,
)
from assayer.functions.verdicts import FAILED, PASSED, evaluate_bounds, status
from assayer.operators.frames import create_local_dataframe
from assayer.operators.quantiles import compute_column_quantiles
from assayer.tables import TableColumn

STATISTICS = {
    "min": F.min,
    "max": F.max,
    "mean": avg,
    "sum": F.sum,
    "stdev": sample_deviation,
}

_MAX_DECIMAL_PRECISION = 38


def statistic(name: str, column: TableColumn) -> Column:
    """Return the aggregate expression for one of :data:`STATISTICS` as a double; decimal sums stay exact."""
    value = column.require_numeric().value
    if name == "sum" and isinstance(column.data_type, DecimalType):
        return F.sum(
            value.cast(DecimalType(_MAX_DECIMAL_PRECISION, column.data_type.scale))
        )
    return STATISTICS[name](finite_or_null(value.cast("double")))


def check_group_statistics(
    column: TableColumn, group_by: Sequence[str | Column], limits: Mapping[str, Bounds]
) -> DataFrame:
    """Return one row per group and ``statistic`` in ``limits``: ``value_count``, ``observed`` and the check result.

    A group with too few values for the statistic fails as Unknown.
    """
    result_structs = []
    for name, bounds in limits.items():
        observed = statistic(name, column)
        result_structs.append(
            struct(
                lit(name).alias("statistic"),
                count_if(is_finite(column.value)).alias("value_count"),
                observed.alias("observed"),
                *evaluate_bounds(observed, bounds),
            )
        )
    results_df = column.table.frame.groupBy(*group_by).agg(
        array(*result_structs).alias("_verdicts")
    )
    return results_df.select("*", inline("_verdicts")).drop("_verdicts")


def check_percentiles(
    columns: Sequence[TableColumn], limits: Mapping[int, Bounds]
) -> DataFrame:
    """Return one row per column and percentile, with the exact value as ``observed``. A column with no values fails."""
    quantiles = compute_column_quantiles(
        columns, [percentile / 100 for percentile in limits]
    )
    rows = []
    for column in columns:
        for (percentile, bounds), observed in zip(
            limits.items(), quantiles.get(column, [None] * len(limits)), strict=True
        ):
            rows.append(
                (
                    *column.label,
                    percentile,
                    observed,
                    PASSED if observed in bounds else FAILED,
                )
            )
    schema = "table_name string, column_name string, percentile int, observed double, status string"
    return create_local_dataframe(columns[0].table.spark, rows, schema)


def check_approximate_percentiles(
    column: TableColumn,
    group_by: Sequence[str],
    percentiles: Sequence[int],
    bounds: Bounds,
    rank_error: float,
) -> DataFrame:
    """Return one row per group and percentile. ``observed`` is an actual value from the group.

    Its rank is off by at most ``rank_error`` times the group size. Each task summarises its part of
    a group in a bounded-size sketch, so memory use stays bounded even for very large groups.
    """
    value = column.require_numeric().as_double().value
    quantiles = percentile_approx(
        value,
        [percentile / 100 for percentile in percentiles],
        math.ceil(2 / rank_error),
    )
    grouped = column.table.frame.filter(is_finite(value)).groupBy(*group_by)
    pairs = arrays_zip(lit(list(percentiles)).alias("percentile"), col("observed"))
    return (
        grouped.agg(count("*").alias("value_count"), quantiles.alias("observed"))
        .select(*group_by, "value_count", inline(pairs))
        .select(
            *group_by,
            "percentile",
            "value_count",
            "observed",
            status(~bounds.outside(col("observed"))),
        )
    )
