"""Detect anomalies without configured rules: nulls, outliers and rare values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from assayer.functions.numbers import iqr_fences, is_outlier
from assayer.functions.verdicts import NO_ANOMALY, severity
from assayer.isolation import run_concurrently
from assayer.operators.cells import (
    COLUMN_NO,
    collect_by_column,
    with_column_names,
    aggregate_columns,
    melt,
)
from assayer.operators.distinct import estimate_distinct
from assayer.operators.frames import create_local_dataframe
from assayer.operators.quantiles import QUARTILES, compute_column_quantiles
from assayer.operators.sampling import Sample
from assayer.rules.rows import RowCheck, count_failures, not_null
from assayer.runs import Run
from assayer.tables import Table, TableColumn, list_columns

# The maximum cardinality of a categorical text column, and the fraction of rows below which a value is rare.
MAX_CATEGORICAL_VALUES = 1000
RARE_VALUE_THRESHOLD = 0.001

BASELINE_DAYS = 28
SPIKE_FACTOR = 3
MIN_SPIKE_NULLS = 3

VERDICT_SCHEMA = """
    `table` string, `column` string, reason string, share double, severity string, confidence_score double,
    detected_at string
"""
_COARSE_SKETCH_BITS = 10
_CATEGORY_COUNTS_SCHEMA = "table_name string, column_name string, value string, row_count bigint, share double"


def build_outlier_checks(columns: Sequence[TableColumn]) -> list[RowCheck]:
    """Build one check per numeric column that flags finite values outside the IQR fences, using exact quartiles.

    Each check reports ``outlier_value``, its ``side`` (low or high), ``lower_fence`` and ``upper_fence``.
    """
    quartiles = compute_column_quantiles(
        [column.require_numeric() for column in columns], QUARTILES
    )
    checks = []
    for column in columns:
        lower, upper = iqr_fences(*map(lit, quartiles.get(column, (0.0, 0.0))))
        value = column.as_double().value
        side = when(value < lower, "low").otherwise("high")
        details = {
            "outlier_value": value,
            "side": side,
            "lower_fence": lower,
            "upper_fence": upper,
        }
        checks.append(RowCheck(column, is_outlier(value, lower, upper), details))
    return checks


def count_categorical_values(columns: Sequence[TableColumn]) -> DataFrame:
    """Return each non-null ``value`` of the categorical text columns with its ``row_count`` and ``share`` of all rows.

    A column is categorical if its distinct count is low and less than half its row count. Approximate counts
    filter out high-cardinality columns first, so names and free text are never shuffled.
    """
    text_columns = [column for column in columns if column.is_text]
    estimates = (
        collect_by_column(
            estimate_distinct(text_columns, _COARSE_SKETCH_BITS), text_columns
        )
        if text_columns
        else {}
    )
    candidates = [
        column
        for column in text_columns
        if estimates[column].distinct_estimate <= 2 * MAX_CATEGORICAL_VALUES
    ]
    if not candidates:
        return create_local_dataframe(
            columns[0].table.spark, [], _CATEGORY_COUNTS_SCHEMA
        )

    column_window = Window.partitionBy(COLUMN_NO)
    table_rows = F.sum("count").over(column_window)
    distinct_count = count("value").over(column_window)
    counts_df = melt(candidates).groupBy(COLUMN_NO, "value").count()
    frequencies_df = counts_df.select(
        COLUMN_NO,
        "value",
        col("count").alias("row_count"),
        (col("count") / table_rows).alias("share"),
        (
            (distinct_count <= MAX_CATEGORICAL_VALUES)
            & (2 * distinct_count < table_rows)
        ).alias("is_code"),
    )
    return with_column_names(
        frequencies_df.filter("is_code AND value IS NOT NULL").drop("is_code"),
        candidates,
    )


def find_rare_values(columns: Sequence[TableColumn]) -> DataFrame:
    """Return the values from :func:`count_categorical_values` whose share is below ``RARE_VALUE_THRESHOLD``."""
    return (
        count_categorical_values(columns)
        .filter(col("share") < RARE_VALUE_THRESHOLD)
        .withColumnRenamed("value", "rare_value")
    )


def detect_column_anomalies(table: Table, run: Run) -> DataFrame:
    """Return exactly one verdict per top-level column, or no rows for an empty table.

    The reason is whichever of nulls, outliers and unusual values affects the most rows, with ties broken in
    that order. The ``confidence_score`` is that reason's row count divided by the sum of all three counts.
    """
    columns = table.columns()
    numeric_columns = [column for column in columns if column.is_numeric]
    check_counts, rare_counts = run_concurrently(
        table.spark,
        lambda: count_failures(
            [*map(not_null, columns), *build_outlier_checks(numeric_columns)]
        ),
        lambda: dict(
            find_rare_values(columns).groupBy("column_name").sum("row_count").collect()
        ),
    )
    outlier_counts = {
        column: counts.failed
        for column, counts in zip(
            numeric_columns, check_counts[len(columns) :], strict=True
        )
    }
    counts_df = create_local_dataframe(
        table.spark,
        [
            (
                *column.label,
                null_counts.checked,
                null_counts.failed,
                outlier_counts.get(column, 0),
                rare_counts.get(column.name, 0),
            )
            for column, null_counts in zip(
                columns, check_counts[: len(columns)], strict=True
            )
        ],
        "`table` string, `column` string, rows bigint, nulls bigint, outliers bigint, unusual bigint",
    )

    affected_rows = greatest("nulls", "outliers", "unusual")
    reason = (
        when(affected_rows == 0, NO_ANOMALY)
        .when(affected_rows == col("nulls"), "nulls")
        .when(affected_rows == col("outliers"), "outliers")
        .otherwise("unusual values")
    )
    share = affected_rows / col("rows")
    return counts_df.filter("rows > 0").select(
        "table",
        "column",
        reason.alias("reason"),
        share.alias("share"),
        severity(share),
        zeroifnull(try_divide(affected_rows, expr("nulls + outliers + unusual"))).alias(
            "confidence_score"
        ),
        lit(run.iso_time).alias("detected_at"),
    )


def detect_daily_null_spikes(
    columns: Sequence[TableColumn], batch_date: Column
) -> DataFrame:
    """Compare daily null rates with the pooled rate of the previous four weeks, for columns of a single table.

    ``is_spike`` requires at least ``MIN_SPIKE_NULLS`` nulls and a rate above ``SPIKE_FACTOR`` times ``baseline_share``.
    Rows with a null date are excluded. The window runs over one row per calendar day, regardless of table size.
    """
    null_counts = [
        struct(
            lit(column.name).alias("column_name"),
            count_if(column.value.isNull()).alias("null_count"),
        )
        for column in columns
    ]
    grouped_by_date = (
        columns[0]
        .table.frame.filter(batch_date.isNotNull())
        .groupBy(batch_date.alias("batch_date"))
    )
    counts_df = grouped_by_date.agg(
        count("*").alias("row_count"), array(*null_counts).alias("nulls")
    ).select("*", inline("nulls"))

    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy(unix_date("batch_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline_df = counts_df.withColumns(
        {
            "earlier_nulls": F.sum("null_count").over(baseline_window),
            "earlier_rows": F.sum("row_count").over(baseline_window),
        }
    )
    # Cross-multiply the counts to avoid rounding errors when a rate is exactly at the threshold.
    exceeds_threshold = f"null_count * 1BD * earlier_rows > {SPIKE_FACTOR}BD * earlier_nulls * row_count"
    return baseline_df.selectExpr(
        "column_name",
        "batch_date",
        "row_count",
        "null_count",
        "earlier_nulls / earlier_rows AS baseline_share",
        f"(null_count >= {MIN_SPIKE_NULLS} AND {exceeds_threshold}) IS TRUE AS is_spike",
    )


def screen_missing_values(samples: Sequence[Sample]) -> DataFrame:
    """Return each column's share of null or blank sampled rows and its severity, excluding empty tables."""
    row_counts = {sample.table: sample.table_rows for sample in samples}

    def build_aggregates(column: TableColumn) -> dict[str, str]:
        non_missing_count = (
            f"count_if(trim({column.sql}) != '')"
            if column.is_text
            else f"count({column.sql})"
        )
        return {
            "table_rows": f"{row_counts[column.table]}L",
            "sample_rows": "count(*)",
            "missing_share": f"try_divide(count(*) - {non_missing_count}, count(*))",
        }

    columns = list_columns(row_counts)
    stats_df = aggregate_columns(columns, build_aggregates).filter("table_rows > 0")
    return with_column_names(
        stats_df.select("*", severity(col("missing_share"))), columns
    )
