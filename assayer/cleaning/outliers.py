"""Per-group outlier detection that tolerates heavily skewed group sizes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least, pandas_udf, when

from assayer.functions.numbers import iqr_fences, finite_or_null, is_outlier
from assayer.operators.histograms import resolve_with_histograms
from assayer.operators.lookups import lookup_join
from assayer.operators.quantiles import QUARTILES, compute_group_quantiles

DEFAULT_MAX_STDDEVS = 3.0

_OUTCOME_SCHEMA = """
    rounds int, kept_count bigint, removed_count bigint, kept_min double, kept_max double, kept_mean double,
    unclear array<bigint>
"""


def with_iqr_outlier_flags(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Add ``is_outlier`` and ``capped`` columns, using IQR fences from each group's exact quartiles.

    ``capped`` is the nearest fence for outliers, null for NaN and infinities, and the original value otherwise.
    """
    lower, upper = iqr_fences(col("quantiles")[0], col("quantiles")[1])
    fences_df = compute_group_quantiles(df, keys, value, QUARTILES).select(
        *keys, lower.alias("_lower"), upper.alias("_upper")
    )
    lower, upper = col("_lower"), col("_upper")
    outlier_flag = is_outlier(value, lower, upper).eqNullSafe(True)
    capped = when(outlier_flag, greatest(lower, least(value, upper))).otherwise(
        finite_or_null(value)
    )
    joined_df = lookup_join(df, fences_df, keys, "left")
    return joined_df.withColumns({"is_outlier": outlier_flag, "capped": capped}).drop(
        "_lower", "_upper"
    )


def compute_sigma_clip_ranges(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    max_stddevs: float = DEFAULT_MAX_STDDEVS,
) -> DataFrame:
    """Iteratively sigma-clip each group's finite values around their mean until no more are removed.

    Return one row per group with ``rounds`` (iterations that removed values), ``kept_count``, ``removed_count``,
    ``kept_min``, ``kept_max`` and ``kept_mean``. All values between ``kept_min`` and ``kept_max`` are retained.

    Clipping runs on each group's histogram, so dozens of iterations need only a few scans.
    """

    def clip_histograms(bins_df: DataFrame) -> DataFrame:
        sorted_bins = expr(
            "sort_array(collect_list(struct(low, high, rows, mean, variance, bin))) AS bins"
        )
        bin_fields = [
            f"bins.{name}"
            for name in ("bin", "low", "high", "rows", "mean", "variance")
        ]
        histograms_df = bins_df.fillna(0, "bin").groupBy(*keys).agg(sorted_bins)
        return histograms_df.select(
            *keys, _make_sigma_clipper(max_stddevs)(*bin_fields).alias("outcome")
        ).select(*keys, "outcome.*")

    return resolve_with_histograms(df, keys, value, clip_histograms)


def filter_within_ranges(
    df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return the rows whose value is within their group's range from :func:`compute_sigma_clip_ranges`."""
    joined_df = lookup_join(df, ranges_df.select(*keys, "kept_min", "kept_max"), keys)
    return joined_df.where(value.between(col("kept_min"), col("kept_max"))).drop(
        "kept_min", "kept_max"
    )


def _make_sigma_clipper(max_stddevs: float):
    """Build a pandas UDF that sigma-clips each histogram. It is a closure, so executors need not import this package."""

    def clip_histogram(
        bins: np.ndarray, low: np.ndarray, high: np.ndarray, counts, means, variances
    ) -> tuple:
        is_kept = np.ones(len(bins), bool)
        spans_bound = np.zeros(len(bins), bool)
        iterations = 0
        means = means.clip(low, high)
        while low[is_kept].min() < high[is_kept].max():
            mean = np.average(means[is_kept], weights=counts[is_kept])
            sum_of_squares = counts[is_kept] @ (
                variances[is_kept] + (means[is_kept] - mean) ** 2
            )
            threshold = max_stddevs * np.sqrt(
                sum_of_squares / (counts[is_kept].sum() - 1)
            )
            should_clip = is_kept & (np.abs(means - mean) > threshold)
            is_inside = (mean - low <= threshold) & (high - mean <= threshold)
            is_outside = (mean - high > threshold) | (low - mean > threshold)
            spans_bound |= is_kept & ~is_inside & ~is_outside
            if not should_clip.any() or should_clip[is_kept].all():
                break
            is_kept = is_kept & ~should_clip
            iterations = iterations + 1

        # A bin spanning a clipping bound was kept or dropped whole, so the true bounds may lie in adjacent bins.
        needs_refinement = (
            spans_bound | np.roll(spans_bound, 1) | np.roll(spans_bound, -1)
        ) & (low < high)
        kept_stats = (
            low[is_kept].min(),
            high[is_kept].max(),
            np.average(means[is_kept], weights=counts[is_kept]),
        )
        return (
            iterations,
            counts[is_kept].sum(),
            counts[~is_kept].sum(),
            *kept_stats,
            bins[needs_refinement],
        )

    @pandas_udf(_OUTCOME_SCHEMA)
    def sigma_clip_udf(*bin_fields: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [clip_histogram(*histogram) for histogram in zip(*bin_fields, strict=True)]
        )

    return sigma_clip_udf
