"""Compare Spark rows with DuckDB or plain Python results, ignoring row order and floating-point rounding."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from assayer.freight.equivalents import load_equivalent_sql


def run_sql(statement: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view, and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def diff_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> str | None:
    """Describe the differences between two multisets of rows, or return None if they match."""
    actual_counts = Counter(map(_normalize_nan, actual))
    expected_counts = Counter(map(_normalize_nan, expected))
    extra, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if len(extra) != len(missing):
        return f"{actual_counts.total()} rows instead of {expected_counts.total()}; surplus {extra[:3]}, lacking {missing[:3]}"
    mismatches = [
        pair
        for pair in zip(extra, missing)
        if len(pair[0]) != len(pair[1]) or not all(map(_is_close, *pair))
    ]
    return (
        f"{len(mismatches)} rows differ, such as (actual, expected) {mismatches[:3]}"
        if mismatches
        else None
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    diff = diff_rows(
        *(
            rows.collect() if isinstance(rows, DataFrame) else rows
            for rows in (actual, expected)
        )
    )
    assert diff is None, diff


def assert_matches_reference_sql(
    query: Callable, spark: SparkSession, data_dir: str | Path
) -> None:
    columns, expected = run_sql(load_equivalent_sql(query), data_dir)
    assert_rows_equal(
        [
            [row[name] for name in columns]
            for row in query(spark, str(data_dir)).collect()
        ],
        expected,
    )


def _normalize_nan(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_nan, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors cannot change which rows are paired."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float | int):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
