"""Column-level min, max, mean and standard deviation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

from assayer.functions.numbers import finite_or_null, finite_or_null_sql
from assayer.functions.sql_text import to_double_literal
from assayer.operators.cells import collect_column_aggregates
from assayer.tables import TableColumn


@dataclass(frozen=True)
class Moments:
    """Summary statistics of a column's finite values. A statistic is None if there are too few values."""

    low: float | None
    high: float | None
    mean: float | None
    deviation: float | None

    def z_score(self, value: Column) -> Column:
        """Return the z-score, or null if the value is not finite or the column has no variance."""
        return self._rescaled(value, self.mean, self.deviation)

    def place_in_range(self, value: Column) -> Column:
        """Min-max scale the value to [0, 1]. Returns null in the same cases as :meth:`z_score`."""
        return self._rescaled(
            value, self.low, None if self.low is None else self.high - self.low
        )

    def _rescaled(
        self, value: Column, offset: float | None, scale: float | None
    ) -> Column:
        if self.low == self.high or not scale:
            return lit(None).cast("double")
        return (finite_or_null(value).cast("double") - offset) / scale


def compute_column_moments(
    columns: Sequence[TableColumn],
) -> dict[TableColumn, Moments]:
    """Compute the moments of all columns in one scan per table, using the sample standard deviation (n-1).

    A column whose squared values overflow is scanned again, scaled by its largest absolute value.
    """
    moments = _compute_scaled_moments(dict.fromkeys(columns, 1.0))
    overflow_scales = {
        column: max(-stats.low, stats.high)
        for column, stats in moments.items()
        if not math.isfinite((stats.mean or 0) + (stats.deviation or 0))
    }
    return moments | _compute_scaled_moments(overflow_scales)


def _compute_scaled_moments(
    scales: Mapping[TableColumn, float],
) -> dict[TableColumn, Moments]:
    def build_aggregates(column: TableColumn) -> dict[str, str]:
        value_sql = finite_or_null_sql(column.sql)
        scale_sql = to_double_literal(scales[column])
        return {
            "low": f"min({value_sql})",
            "high": f"max({value_sql})",
            "mean": f"avg({value_sql} / {scale_sql}) * {scale_sql}",
            "deviation": f"stddev_samp({value_sql} / {scale_sql}) * {scale_sql}",
        }

    rows = collect_column_aggregates(list(scales), build_aggregates)
    return {
        column: Moments(row.low, row.high, row.mean, row.deviation)
        for column, row in rows.items()
    }
