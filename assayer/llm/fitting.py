"""Shared model-fitting utilities: deterministic bounded sampling and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, tanh, xxhash64

from assayer.operators.lookups import lookup_join

_MAX_NEWTON_ITERATIONS = 100


def bounded_sample(df: DataFrame, max_rows: int, per: str | None = None) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, overall or for each value of the column ``per``.

    Sampling is based on a hash of each row, so it is deterministic across clusters and retries. Rows are filtered
    map-side, and only about ``max_rows`` of them are shuffled. With ``per``, the sampling rate is based on each
    group's distinct row count, so heavily duplicated rows do not cause the rest of the group to be undersampled.
    """
    row_hash = xxhash64(*df.columns)
    sample_key = row_hash / 2.0**64 + 0.5
    if per is None:
        return (
            df.filter(sample_key * df.count() <= max_rows)
            .distinct()
            .orderBy(sample_key)
            .limit(max_rows)
        )
    with_counts = lookup_join(
        df, df.groupBy(per).agg(approx_count_distinct(row_hash).alias("_rows")), [per]
    )
    sampled = (
        with_counts.filter(sample_key * col("_rows") <= max_rows)
        .select(*df.columns)
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy(per).orderBy(sample_key))
    return (
        sampled.withColumn("_place", row_number)
        .filter(col("_place") <= max_rows)
        .drop("_place")
    )


@dataclass(frozen=True)
class PlattCalibration:
    """Platt scaling (Platt, 1999): a logistic function that maps a model's raw score to a probability."""

    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
    ) -> PlattCalibration:
        """Fit on held-out scores and the class counts at each score. With no data, every probability is 0.5.

        Targets are smoothed away from 0 and 1, so the slope stays finite when the classes are perfectly separable.
        """
        counts = positives + negatives
        targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
            negatives.sum() + 2
        )
        design = np.column_stack([scores, np.ones(len(scores))])
        coefficients = np.zeros(2)
        for _ in range(_MAX_NEWTON_ITERATIONS):
            fitted = (1 + np.tanh(design @ coefficients / 2)) / 2
            hessian = design.T * (
                counts * fitted * (1 - fitted)
            ) @ design + 1e-6 * np.eye(2)
            coefficients += (
                np.linalg.solve(hessian, design.T @ (targets - counts * fitted)) / 2
            )
        return cls(*coefficients.tolist())

    def probability(self, score: Column) -> Column:
        return (1 + tanh((score * self.slope + self.intercept) / 2)) / 2
