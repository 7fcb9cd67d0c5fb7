"""Row-level checks. All checks on the same table share a single scan."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    concat_ws,
    count,
    count_if,
    explode,
    isnan,
    lit,
    nanvl,
    regexp_count,
    regexp_extract,
    struct,
    trim,
    when,
)

from assayer.functions.numbers import Bounds
from assayer.functions.parsing import (
    ISO_DATE_FORMAT,
    TYPE_PARSERS,
    date_format_to_regex,
    is_full_match,
    parse_date,
    with_strict_end_anchor,
)
from assayer.functions.sql_text import quote_text
from assayer.operators.frames import any_of, union_all
from assayer.operators.moments import compute_column_moments
from assayer.tables import TableColumn, group_by_key


@dataclass(frozen=True, eq=False)
class RowCheck:
    """A check that fails rows where ``fails`` is true; null passes. ``details`` are reported with each failure.

    ``prepare`` adds helper columns that ``fails`` needs, and must not add or drop rows.
    """

    column: TableColumn
    fails: Column
    details: Mapping[str, Column] = field(default_factory=dict)
    prepare: Callable[[DataFrame], DataFrame] | None = None
    checks_nulls: bool = False

    def reporting(self, **details: Column) -> RowCheck:
        """Return a copy of this check with its details replaced."""
        return replace(self, details=details)


class CheckCounts(NamedTuple):
    checked: int
    failed: int


class RestrictedContent(NamedTuple):
    """A pattern that must not appear in free text. Only values that contain ``marker`` are searched."""

    name: str
    pattern: str
    marker: str = ""


# Only attempt a match at a token boundary or the end of the previous match, to keep the search linear on long strings.
EMAIL_IN_TEXT = RestrictedContent(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._-]))[A-Za-z0-9._-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "@",
)
PHONE_IN_TEXT = RestrictedContent("phone", r"\+[0-9][0-9 ()-]{6,}[0-9]", "+")


def not_null(column: TableColumn) -> RowCheck:
    return RowCheck(column, column.value.isNull(), checks_nulls=True)


def between(column: TableColumn, bounds: Bounds) -> RowCheck:
    """Check a numeric range, reporting ``problem`` (below, above or not_a_number) and ``failed_value`` (null for NaN)."""
    number = column.require_numeric().value
    problem = (
        when(isnan(number), "not_a_number")
        .when(bounds.below(number), "below")
        .otherwise("above")
    )
    failed_value = nanvl(number.cast("double"), lit(None))
    return RowCheck(
        column,
        bounds.outside(number),
        {"problem": problem, "failed_value": failed_value},
    )


def length_between(column: TableColumn, bounds: Bounds) -> RowCheck:
    """Check string length, reporting ``value_length`` in code points and ``problem`` (too_short or too_long)."""
    length = char_length(column.require_text().value)
    problem = when(bounds.below(length), "too_short").otherwise("too_long")
    return RowCheck(
        column,
        bounds.below(length) | bounds.above(length),
        {"value_length": length, "problem": problem},
    )


def matches_regex(column: TableColumn, pattern: str) -> RowCheck:
    """Check that the pattern matches anywhere in the value; ``^`` and ``$`` anchor it to the absolute start and end."""
    text = column.require_text().value
    return RowCheck(
        column, ~text.rlike(with_strict_end_anchor(pattern)), {"failed_value": text}
    )


def does_not_contain(column: TableColumn, content: RestrictedContent) -> RowCheck:
    """Check for restricted content, reporting ``pattern_name``, ``first_match`` and the value's ``match_count``."""
    text = column.require_text().value
    pattern = with_strict_end_anchor(content.pattern)
    details = {
        "pattern_name": lit(content.name),
        "first_match": regexp_extract(text, pattern, 0),
        "match_count": regexp_count(text, lit(pattern)),
    }
    return RowCheck(
        column, text.contains(content.marker) & text.rlike(pattern), details
    )


def is_date(column: TableColumn, layout: str = ISO_DATE_FORMAT) -> RowCheck:
    """Check dates, reporting ``failed_value`` and ``problem`` (no_such_day if the format matches, otherwise layout)."""
    text = column.require_text().value
    pattern = date_format_to_regex(layout)
    well_formed = is_full_match(text, pattern) if pattern else lit(False)
    details = {
        "failed_value": text,
        "problem": when(well_formed, "no_such_day").otherwise("layout"),
    }
    return RowCheck(
        column, text.isNotNull() & parse_date(text, [layout]).isNull(), details
    )


def is_parseable_as(column: TableColumn, type_name: str) -> RowCheck:
    """Check that strings parse as the given type, ignoring case and leading or trailing spaces."""
    text = column.require_text().value
    details = {"expected_type": lit(type_name), "failed_value": text}
    return RowCheck(
        column, text.isNotNull() & TYPE_PARSERS[type_name](trim(text)).isNull(), details
    )


def build_z_score_checks(
    thresholds: Sequence[tuple[TableColumn, float]],
) -> list[RowCheck]:
    """Build one check per column and threshold. Eagerly scans the tables once for means and standard deviations."""
    moments = compute_column_moments(
        [column.require_numeric() for column, _ in thresholds]
    )
    checks = []
    for column, threshold in thresholds:
        z_score = moments[column].z_score(column.value)
        details = {"failed_value": column.as_double().value, "z_score": z_score}
        checks.append(RowCheck(column, F.abs(z_score) >= threshold, details))
    return checks


def failing_rows(checks: Iterable[RowCheck]) -> DataFrame:
    """Return one row per failing row and check: ``table_name``, ``column_name``, ``row_key`` and the details.

    All checks must have the same detail schema. There is no shuffle, and passing rows are filtered out
    before the failure structs are built.
    """
    failure_dfs = []
    for table, table_checks in group_by_key(
        checks, lambda check: check.column.table
    ).items():
        row_key = table.row_key.value.alias("row_key")
        failures = []
        for check in table_checks:
            details = [detail.alias(name) for name, detail in check.details.items()]
            column_name = lit(check.column.name).alias("column_name")
            failures.append(when(check.fails, struct(column_name, row_key, *details)))
        failure_dfs.append(
            _prepare_check_frame(table_checks)
            .filter(any_of(check.fails for check in table_checks))
            .select(explode(array(*failures)).alias("failure"))
            .filter("failure IS NOT NULL")
            .selectExpr(f"{quote_text(table.name)} AS table_name", "failure.*")
        )
    return union_all(failure_dfs)


def count_failures(checks: Sequence[RowCheck]) -> list[CheckCounts]:
    """Return the checked and failed row counts for each check. All checks must be on the same table."""
    counts = [
        array(
            count("*" if check.checks_nulls else check.column.value),
            count_if(check.fails),
        )
        for check in checks
    ]
    return [
        CheckCounts(*pair)
        for pair in _prepare_check_frame(checks)
        .select(array(*counts).alias("tallies"))
        .first()
        .tallies
    ]


def with_failed_rules(checks: Mapping[str, RowCheck]) -> DataFrame:
    """Return all rows of the checked table with ``failed_rules`` (sorted, comma-separated) and ``failure_count``."""
    table_checks = list(checks.values())
    return _prepare_check_frame(table_checks).select(
        *[column.sql for column in table_checks[0].column.table.columns()],
        concat_ws(
            ",", *[when(checks[name].fails, name) for name in sorted(checks)]
        ).alias("failed_rules"),
        sum(when(check.fails, 1).otherwise(0) for check in table_checks).alias(
            "failure_count"
        ),
    )


def _prepare_check_frame(checks: Sequence[RowCheck]) -> DataFrame:
    df = checks[0].column.table.frame
    for prepare in dict.fromkeys(check.prepare for check in checks if check.prepare):
        df = prepare(df)
    return df
