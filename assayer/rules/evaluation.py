"""Evaluation logic for each catalog rule.

Rules run in two steps. ``prepare`` validates one spec without reading the table and raises if it is invalid.
``judge`` then evaluates all of a table's prepared specs that use the same evaluator as one batch, so they share scans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from assayer.functions.parsing import ISO_DATE_FORMAT, NUMBER_PATTERN, parse_date
from assayer.functions.verdicts import (
    AGGREGATE,
    FAILED,
    ROW_LEVEL,
    TYPE_MISMATCH,
    UNKNOWN,
)
from assayer.operators.cells import COLUMN_NO, collect_by_column
from assayer.operators.frames import union_all
from assayer.operators.quantiles import compute_column_quantiles
from assayer.rules import catalog, rows
from assayer.rules.divergence import compute_kl_divergence
from assayer.rules.frequencies import (
    compute_distinct_counts,
    check_most_common_values,
    unique,
)
from assayer.rules.lists import ApprovedValues
from assayer.rules.sequences import find_order_violations
from assayer.rules.specs import SpecResult, ListPolicy, RuleSpec
from assayer.rules.statistics import statistic
from assayer.rules.two_samples import bootstrapped_ks_test
from assayer.session import pin
from assayer.tables import MissingColumnError, Table, TableColumn

# Default allowed data types for the type rule when a spec lists none.
STANDARD_TYPES = "string,int,double"


@dataclass(frozen=True, eq=False)
class Target:
    """A spec with its resolved column, the tables and approved values it can reference, and its ``prepare`` output."""

    spec: RuleSpec
    column: TableColumn
    tables: Mapping[str, Table]
    approved: ApprovedValues
    prepared: Any = None


class Evaluation(NamedTuple):
    """A rule's evaluation steps. ``prepare`` may return a :class:`SpecResult` directly if no data is needed."""

    prepare: Callable[[Target], Any]
    judge: Callable[[Sequence[Target]], list[SpecResult]] | None = None


def find_column(
    tables: Mapping[str, Table], table_name: str, column_name: str
) -> TableColumn:
    if table_name not in tables:
        raise MissingColumnError(f"Table {table_name} does not exist")
    return tables[table_name].column(column_name, nested=False)


def _check_declared_type(target: Target) -> SpecResult:
    column = target.column
    allowed_types = (target.spec.argument or STANDARD_TYPES).lower().replace(" ", "")
    type_aliases = (
        column.type_name,
        column.zoneless_type_name,
        type(column.data_type).__name__.lower(),
    )
    if any(f",{alias}," in f",{allowed_types}," for alias in type_aliases):
        return SpecResult()
    return SpecResult(TYPE_MISMATCH, detail=column.type_name)


def _require_approved_list_column(target: Target) -> TableColumn:
    if not target.approved.covers(target.column.require_text()):
        raise ValueError(f"{target.column} has no approved values")
    return target.column


def _prepare_in_set(target: Target) -> rows.RowCheck | SpecResult:
    if target.spec.lists is ListPolicy.REQUIRED:
        _require_approved_list_column(target)
    if target.spec.lists is ListPolicy.OPTIONAL and not target.approved.covers(
        target.column
    ):
        return SpecResult()
    return target.approved.check(target.column)


def _dry_run_expression(target: Target, expression: Callable[[Column], Column]) -> None:
    """Fail fast on an invalid regex or date format. Spark only raises at execution, which would fail a shared scan."""
    target.column.table.spark.sql("VALUES ('') AS trial(text)").select(
        expression(col("text"))
    ).collect()


def _pattern(target: Target) -> str:
    pattern = target.spec.required("argument")
    _dry_run_expression(target, lambda text: text.rlike(pattern))
    return pattern


def _prepare_regex_match(target: Target) -> rows.RowCheck:
    return rows.matches_regex(target.column, _pattern(target))


def _prepare_regex_not_match(target: Target) -> rows.RowCheck:
    return rows.does_not_contain(
        target.column, rows.RestrictedContent(target.spec.rule, _pattern(target))
    )


def _prepare_date_check(target: Target) -> rows.RowCheck:
    date_format = target.spec.argument or ISO_DATE_FORMAT
    _dry_run_expression(target, lambda text: parse_date(text, [date_format]))
    return rows.is_date(target.column, date_format)


def _prepare_z_score(target: Target) -> tuple[TableColumn, float]:
    return target.column.require_numeric(), target.spec.required("max_value")


def _prepare_statistic(name: str, target: Target) -> Column:
    return statistic(name, target.column).cast("double")


def _parse_probability(target: Target) -> float:
    target.column.require_numeric()
    argument = target.spec.required("argument").strip()
    if not re.fullmatch(NUMBER_PATTERN, argument) or not 0 <= float(argument) <= 1:
        raise ValueError(f"A quantile is a number from 0 to 1, unlike {argument!r}")
    return float(argument)


def _get_ordering_column(target: Target) -> TableColumn:
    return target.column.table.column(target.spec.required("argument"))


def _get_divergence_limit(target: Target) -> float:
    if not target.approved.planned().covers(target.column):
        raise ValueError(f"{target.column} has no expected shares")
    return target.spec.required("max_value")


def _prepare_ks_samples(target: Target) -> DataFrame:
    target.spec.required("min_value")
    table_name, _, column_name = target.spec.required("argument").partition(".")
    sample_columns = {
        True: find_column(target.tables, table_name, column_name),
        False: target.column,
    }
    return union_all(
        column.table.frame.selectExpr(
            f"{column.require_numeric().as_double().sql} AS value",
            f"{is_baseline} AS is_baseline",
        )
        for is_baseline, column in sample_columns.items()
    )


def _row_finding(
    spec: RuleSpec, counts: rows.CheckCounts, evidence: rows.RowCheck | DataFrame
) -> SpecResult:
    has_tolerance = (
        spec.mostly is not None and spec.rule != catalog.DISTINCT_IN_SET.name
    )
    passed = not counts.failed or (
        has_tolerance
        and (counts.checked - counts.failed) / counts.checked >= spec.mostly
    )
    return SpecResult(
        None if passed else ROW_LEVEL,
        *counts,
        evidence=evidence if counts.failed else None,
    )


def _statistic_finding(
    observed: float | None, predicate: Callable[[float], bool]
) -> SpecResult:
    if observed is None:
        return SpecResult(UNKNOWN)
    return SpecResult(None if predicate(observed) else AGGREGATE, observed=observed)


def _check_bounds(target: Target, observed: float | None) -> SpecResult:
    return _statistic_finding(observed, lambda value: value in target.spec.bounds)


def _evaluate_rows(targets: Sequence[Target]) -> list[SpecResult]:
    target_counts = zip(
        targets,
        rows.count_failures([target.prepared for target in targets]),
        strict=True,
    )
    return [
        _row_finding(target.spec, counts, target.prepared)
        for target, counts in target_counts
    ]


def _evaluate_z_scores(targets: Sequence[Target]) -> list[SpecResult]:
    checks = rows.build_z_score_checks([target.prepared for target in targets])
    return _evaluate_rows(
        [
            replace(target, prepared=check)
            for target, check in zip(targets, checks, strict=True)
        ]
    )


def _evaluate_uniqueness(targets: Sequence[Target]) -> list[SpecResult]:
    return _evaluate_rows(
        [replace(target, prepared=unique(target.column)) for target in targets]
    )


def _evaluate_statistics(targets: Sequence[Target]) -> list[SpecResult]:
    stats = (
        targets[0]
        .column.table.frame.select(array(*[target.prepared for target in targets]))
        .first()[0]
    )
    return [
        _check_bounds(target, observed)
        for target, observed in zip(targets, stats, strict=True)
    ]


def _evaluate_quantiles(targets: Sequence[Target]) -> list[SpecResult]:
    quantiles = compute_column_quantiles(
        [target.column for target in targets], [target.prepared for target in targets]
    )
    return [
        _check_bounds(
            target,
            quantiles[target.column][index] if target.column in quantiles else None,
        )
        for index, target in enumerate(targets)
    ]


def _evaluate_proportions(targets: Sequence[Target]) -> list[SpecResult]:
    columns = _distinct_columns(targets)
    counts_by_column = collect_by_column(compute_distinct_counts(columns), columns)
    return [
        _check_bounds(target, counts_by_column[target.column].observed)
        for target in targets
    ]


def _evaluate_most_common(targets: Sequence[Target]) -> list[SpecResult]:
    columns = _distinct_columns(targets)
    grouped_modes = check_most_common_values(columns, targets[0].approved).groupBy(
        COLUMN_NO
    )
    mode_by_column = collect_by_column(
        grouped_modes.agg(
            expr("min(struct(is_approved, common_value, status)) AS winner")
        ),
        columns,
    )

    def build_result(value: str | None, status: str) -> SpecResult:
        return (
            SpecResult(UNKNOWN)
            if value is None
            else SpecResult(AGGREGATE if status == FAILED else None, detail=value)
        )

    return [
        build_result(*mode_by_column[target.column].winner[1:]) for target in targets
    ]


def _evaluate_divergence(targets: Sequence[Target]) -> list[SpecResult]:
    columns = _distinct_columns(targets)
    divergence_by_column = collect_by_column(
        compute_kl_divergence(columns, targets[0].approved.planned()), columns
    )

    def evaluate_target(target: Target) -> SpecResult:
        row = divergence_by_column[target.column]
        if row.unplanned_rows:
            return SpecResult(
                AGGREGATE,
                detail=f"{row.unplanned_rows} rows have a value without an expected share",
            )
        return _statistic_finding(
            row.divergence, lambda divergence: divergence < target.prepared
        )

    return [evaluate_target(target) for target in targets]


def _evaluate_distributions(targets: Sequence[Target]) -> list[SpecResult]:
    def evaluate_target(target: Target) -> SpecResult:
        ks_result = bootstrapped_ks_test(target.prepared, keys=[]).first()
        return _statistic_finding(
            ks_result.p_value, lambda p_value: p_value > target.spec.min_value
        )

    return [evaluate_target(target) for target in targets]


def _evaluate_sequences(targets: Sequence[Target]) -> list[SpecResult]:
    def evaluate_target(target: Target) -> SpecResult:
        column = target.column
        order_column = target.prepared
        violations_df = pin(
            find_order_violations(
                column,
                [order_column],
                decreasing=target.spec.rule == catalog.DECREASING.name,
            )
        )
        checked_count = (
            column.table.frame.selectExpr(
                f"{column.sql} AS value", f"{order_column.sql} AS place"
            )
            .dropna()
            .count()
        )
        return _row_finding(
            target.spec,
            rows.CheckCounts(checked_count, violations_df.count()),
            violations_df,
        )

    return [evaluate_target(target) for target in targets]


def _distinct_columns(targets: Sequence[Target]) -> list[TableColumn]:
    return list(dict.fromkeys(target.column for target in targets))


EVALUATIONS = {
    catalog.EXISTS: Evaluation(lambda target: SpecResult()),
    catalog.IN_TYPE_LIST: Evaluation(_check_declared_type),
    catalog.NOT_NULL: Evaluation(
        lambda target: rows.not_null(target.column), _evaluate_rows
    ),
    catalog.BETWEEN: Evaluation(
        lambda target: rows.between(target.column, target.spec.bounds), _evaluate_rows
    ),
    catalog.LENGTH_BETWEEN: Evaluation(
        lambda target: rows.length_between(target.column, target.spec.bounds),
        _evaluate_rows,
    ),
    catalog.IN_SET: Evaluation(_prepare_in_set, _evaluate_rows),
    catalog.DISTINCT_IN_SET: Evaluation(_prepare_in_set, _evaluate_rows),
    catalog.MATCHES: Evaluation(_prepare_regex_match, _evaluate_rows),
    catalog.NOT_MATCHES: Evaluation(_prepare_regex_not_match, _evaluate_rows),
    catalog.DATE_PARSEABLE: Evaluation(_prepare_date_check, _evaluate_rows),
    catalog.Z_SCORE: Evaluation(_prepare_z_score, _evaluate_z_scores),
    catalog.UNIQUE: Evaluation(lambda target: target.column, _evaluate_uniqueness),
    catalog.MIN_BETWEEN: Evaluation(
        partial(_prepare_statistic, "min"), _evaluate_statistics
    ),
    catalog.MAX_BETWEEN: Evaluation(
        partial(_prepare_statistic, "max"), _evaluate_statistics
    ),
    catalog.MEAN_BETWEEN: Evaluation(
        partial(_prepare_statistic, "mean"), _evaluate_statistics
    ),
    catalog.SUM_BETWEEN: Evaluation(
        partial(_prepare_statistic, "sum"), _evaluate_statistics
    ),
    catalog.STDEV_BETWEEN: Evaluation(
        partial(_prepare_statistic, "stdev"), _evaluate_statistics
    ),
    catalog.QUANTILE_BETWEEN: Evaluation(_parse_probability, _evaluate_quantiles),
    catalog.UNIQUE_PROPORTION: Evaluation(
        lambda target: target.column, _evaluate_proportions
    ),
    catalog.MOST_COMMON_IN_SET: Evaluation(
        _require_approved_list_column, _evaluate_most_common
    ),
    catalog.KL_DIVERGENCE: Evaluation(_get_divergence_limit, _evaluate_divergence),
    catalog.KS_TEST: Evaluation(_prepare_ks_samples, _evaluate_distributions),
    catalog.INCREASING: Evaluation(_get_ordering_column, _evaluate_sequences),
    catalog.DECREASING: Evaluation(_get_ordering_column, _evaluate_sequences),
}
