"""Two-sample Kolmogorov-Smirnov (KS) test for distribution drift.

The statistic is the maximum distance between the two samples' empirical CDFs. It is exact for samples of
any size: rows are counted per value first, and the counts are then accumulated block by block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    lit,
    pandas_udf,
    sequence,
    when,
)

from assayer.functions.numbers import is_finite
from assayer.functions.verdicts import status
from assayer.operators.frames import create_local_dataframe, union_all
from assayer.operators.ordering import with_running_totals
from assayer.tables import TableColumn

SIGNIFICANCE = 0.05
MIN_P_VALUE = 1e-12

BOOTSTRAP_ERROR = 0.02

# Expected gap between a path's continuous and discrete maximum, in standard deviations of one step (Siegmund, 1979).
_OVERSHOOT_CORRECTION = 0.5826
_DRAWS_PER_BATCH = 800_000
_SERIES_TERMS = 6


def ks_test(
    columns: Sequence[TableColumn],
    is_baseline: Column,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Run a KS test of the baseline rows against all other rows, for numeric columns of one table.

    Returns one row per ``column_name``: ``baseline_count``, ``current_count``, ``ks_statistic``, the asymptotic
    ``p_value`` and ``status``. A column with an empty sample fails.
    """
    table = columns[0].table
    numeric_cols = [
        column.require_numeric().as_double().value.alias(column.name)
        for column in columns
    ]
    wide_df = table.frame.select(is_baseline.alias("is_baseline"), *numeric_cols)
    cumulative_df = _cumulative_counts(
        wide_df.unpivot("is_baseline", None, "column_name", "value"), ["column_name"]
    )
    column_names_df = create_local_dataframe(
        table.spark, [(column.name,) for column in columns], "column_name string"
    )
    stats_df = (
        union_all([cumulative_df, column_names_df])
        .groupBy("column_name")
        .agg(*_ks_aggregates())
    )
    return _with_asymptotic_p_value(stats_df).select(
        "*", status(col("p_value") > significance)
    )


def bootstrapped_ks_test(
    samples_df: DataFrame,
    keys: Sequence[str],
    significance: float = SIGNIFICANCE,
    seed: int = 42,
    error: float = BOOTSTRAP_ERROR,
) -> DataFrame:
    """Run a bootstrap KS test per group on rows of ``value`` and ``is_baseline``. Output columns follow :func:`ks_test`.

    ``p_value`` is the fraction of sample pairs, drawn with replacement from the group's pooled values,
    whose statistic is at least the observed one. Unlike the asymptotic p-value, it is valid with ties. Each
    replicate draws counts per bin of the pooled distribution, so its cost does not grow with the group size.

    ``error`` sets the number of replicates and of bins to ``1 / error**2`` each, which bounds the p-value's standard
    error at ``error / 2``. Evaluating only at bin edges would bias the p-value down by up to ``error``, so the
    expected overshoot within each bin is added as a correction.
    """
    bin_count = math.ceil(error**-2)
    batch_count = math.ceil(bin_count / max(_DRAWS_PER_BATCH // bin_count, 1))
    running_count = expr("baseline_upto + current_upto")
    preceding_count = running_count - expr("baseline + current")
    pooled_count = expr("baseline_total + current_total")
    is_bin_end = floor(running_count / pooled_count * bin_count) > floor(
        preceding_count / pooled_count * bin_count
    )
    edge_counts = array(
        preceding_count, col("different_upto") - 1, running_count, col("different_upto")
    )
    edges = flatten(collect_list(when(is_bin_end, edge_counts))).alias("edges")
    stats_df = (
        _cumulative_counts(samples_df, keys)
        .groupBy(*keys)
        .agg(*_ks_aggregates(), edges)
    )

    stat_cols = ["baseline_count", "current_count", "ks_statistic"]
    batches_df = stats_df.withColumn(
        "batch", explode(sequence(lit(1), lit(batch_count)))
    )
    # The rows are small but expensive to process, so repartition to stop Spark from coalescing them into one task.
    repartitioned_df = batches_df.repartition(
        samples_df.sparkSession.sparkContext.defaultParallelism
    )
    p_value_udf = _make_bootstrap_p_value_udf(seed, math.ceil(bin_count / batch_count))
    batch_p_values_df = repartitioned_df.withColumn(
        "share", p_value_udf("edges", *stat_cols, "batch")
    )
    p_values_df = batch_p_values_df.groupBy(*keys, *stat_cols).agg(
        F.round(avg("share"), 9).alias("p_value")
    )
    return p_values_df.select("*", status(col("p_value") > significance))


def _cumulative_counts(samples_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute running counts of each sample's rows and of distinct values (``different``), ordered by value."""
    counts_df = (
        samples_df.where(is_finite(col("value")))
        .groupBy(*keys, "value")
        .agg(
            expr("count_if(is_baseline) AS baseline"),
            expr("count_if(NOT is_baseline) AS current"),
        )
        .withColumn("different", lit(1))
    )
    return with_running_totals(
        counts_df, keys, ["value"], ["baseline", "current", "different"]
    )


def _ks_aggregates() -> list[Column]:
    cdf_distance = "abs(try_divide(baseline_upto, baseline_total) - try_divide(current_upto, current_total))"
    return [
        expr("coalesce(sum(baseline), 0) AS baseline_count"),
        expr("coalesce(sum(current), 0) AS current_count"),
        expr(f"max({cdf_distance}) AS ks_statistic"),
    ]


def _with_asymptotic_p_value(stats_df: DataFrame) -> DataFrame:
    """Add ``p_value`` from Kolmogorov's limiting distribution, with the small-sample correction of Stephens (1970).

    The alternating series converges slowly near 0, so the equivalent, fast-converging theta series is used there.
    """
    sqrt_n = "sqrt(try_divide(double(baseline_count) * current_count, baseline_count + current_count))"
    terms = range(1, _SERIES_TERMS + 1)
    alternating = " + ".join(
        f"{2 * (-1) ** (k - 1)} * exp({-2 * k * k} * scaled * scaled)" for k in terms
    )
    theta = " + ".join(
        f"exp({-((2 * k - 1) * math.pi) ** 2 / 8}D / (scaled * scaled))" for k in terms
    )
    p_value = f"""CASE WHEN scaled < 0.1 THEN 1D
                       WHEN scaled < 1 THEN 1 - sqrt(2 * pi()) / scaled * ({theta})
                       ELSE {alternating} END"""
    return (
        stats_df.withColumn(
            "scaled",
            expr(f"({sqrt_n} + 0.12D + try_divide(0.11D, {sqrt_n})) * ks_statistic"),
        )
        .withColumn("p_value", expr(p_value))
        .withColumn(
            "p_value", when(col("p_value") < MIN_P_VALUE, 0.0).otherwise(col("p_value"))
        )
        .drop("scaled")
    )


def _make_bootstrap_p_value_udf(seed: int, replicates: int):
    """Build a UDF that runs one batch of replicates per row, as a closure so executors need not import this package."""

    def run_batch(
        edges: np.ndarray,
        n_baseline: int,
        n_current: int,
        observed: float,
        batch_id: int,
    ) -> float | None:
        if not n_baseline or not n_current:
            return None
        n_rows, n_distinct = np.diff(
            np.unique(np.append([0, 0], edges).reshape(-1, 2), axis=0), axis=0
        ).T
        probs = n_rows / (n_baseline + n_current)
        overshoot = (
            _OVERSHOOT_CORRECTION
            * np.sqrt(probs * (1 / n_baseline + 1 / n_current))
            * (1 - n_distinct**-0.5)
        )
        rng = np.random.default_rng([seed, batch_id])
        baseline_cdf = (
            rng.multinomial(n_baseline, probs, replicates).cumsum(axis=1) / n_baseline
        )
        current_cdf = (
            rng.multinomial(n_current, probs, replicates).cumsum(axis=1) / n_current
        )
        return float(
            np.mean(
                (np.abs(baseline_cdf - current_cdf) + overshoot).max(axis=1)
                >= observed - 1e-12
            )
        )

    @pandas_udf("double")
    def estimate_p_value(*columns: pd.Series) -> pd.Series:
        return pd.Series(
            [run_batch(*row) for row in zip(*columns, strict=True)], dtype="float64"
        )

    return estimate_p_value
