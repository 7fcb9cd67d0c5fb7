"""Exact numeric statistics for very large groups, using adaptively refined histograms.

Values are assigned to narrow log-scale bins, so the size of a group's histogram depends on its value range
rather than its row count. Any bin that leaves the result unresolved is split in the next scan, down to single
values if necessary. Only bins are shuffled, and values with few significant digits usually need a single scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, var_pop

from assayer.functions.numbers import is_finite
from assayer.operators.frames import union_all
from assayer.operators.lookups import lookup_join
from assayer.session import pin

# Number of bins between x and 2x at each depth. A bin at the finest depth spans at most a few thousand doubles.
BINS_PER_DOUBLING = (2**12, 2**22, 2**32, 2**40)

# Offset that makes log2 of even the smallest double positive, so that a bin has the same sign as its values.
_SMALLEST_EXPONENT = 1075


def resolve_with_histograms(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    resolve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one result row for each group that has finite values.

    ``resolve`` receives one row per group and ``bin``, with the ``rows``, ``low``, ``high``, ``mean`` and ``variance``
    of its values. It returns one row per group with the result and an ``unclear`` array of the bins that must
    be split before the result is exact.
    """
    values_df = df.filter(is_finite(value)).select(
        *keys, value.cast("double").alias("value")
    )
    results = [pin(resolve(_build_histograms(values_df, keys, _bin_sql(0))))]
    while not results[-1].filter("size(unclear) > 0").isEmpty():
        splits_df = (
            union_all(results)
            .groupBy(*keys)
            .agg(
                F.expr("flatten(collect_list(unclear)) AS split"),
                F.expr("min(size(unclear)) > 0 AS is_open"),
            )
        )
        unresolved_df = lookup_join(values_df, splits_df.filter("is_open"), keys)
        results.append(
            pin(resolve(_build_histograms(unresolved_df, keys, _deepest_bin_sql())))
        )
    return union_all(results).filter("size(unclear) = 0").drop("unclear")


def _bin_sql(depth: int) -> str:
    """Return SQL for the bin id at ``depth``. Ids are unique across depths."""
    return f"floor(position * {BINS_PER_DOUBLING[depth]}D) * {len(BINS_PER_DOUBLING)} + {depth}"


def _deepest_bin_sql() -> str:
    """Return SQL for the coarsest bin that has not been split, or null if even the finest has been."""
    bin_exprs = [_bin_sql(depth) for depth in range(len(BINS_PER_DOUBLING))]
    return f"CASE {' '.join(f'WHEN NOT array_contains(split, {expr}) THEN {expr}' for expr in bin_exprs)} END"


def _build_histograms(
    values_df: DataFrame, keys: Sequence[str], bin_sql: str
) -> DataFrame:
    position = F.expr(
        f"coalesce(signum(value) * (log2(abs(value)) + {_SMALLEST_EXPONENT}), 0)"
    )
    binned_df = values_df.withColumn("position", position).withColumn(
        "bin", F.expr(bin_sql)
    )
    return binned_df.groupBy(
        *keys, "bin", F.expr("IF(bin IS NULL, value, 0) AS single_value")
    ).agg(
        count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
    )
