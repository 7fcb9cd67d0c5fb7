"""Rule specifications for a validation suite, and their results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from assayer.functions.numbers import Bounds
from assayer.functions.verdicts import FAILED, PASSED
from assayer.rules.catalog import EXISTS, KS_TEST, STANDARD_RULES, Rule
from assayer.rules.rows import RowCheck
from assayer.tables import Table, list_columns

_SPEC_TYPES = {
    "spec_id": "bigint",
    **dict.fromkeys(("table_name", "column_name", "rule", "argument"), "string"),
    **dict.fromkeys(("min_value", "max_value", "mostly"), "double"),
}


class ListPolicy(Enum):
    """How the two approved-list rules handle a column that has no list.

    Only ``REQUIRED`` needs a string column; the other policies compare values as strings.
    """

    REQUIRED = "a column without a list is a mistake in the spec"
    OPTIONAL = "a column without a list passes"
    CLOSED = "a column without a list has no approved value"


@dataclass(frozen=True)
class RuleSpec:
    """A catalog rule applied to one top-level column.

    ``min_value`` and ``max_value`` are inclusive bounds or a threshold; None means unbounded. Depending on the
    rule, ``argument`` is a pattern, a quantile, a date format, a comma-separated list of types, the sort column,
    or the ``table.column`` to compare with. ``mostly`` is the fraction of values that must pass; None means all.
    """

    spec_id: int
    table_name: str
    column_name: str
    rule: str
    min_value: float | None = None
    max_value: float | None = None
    argument: str | None = None
    mostly: float | None = None
    lists: ListPolicy = ListPolicy.REQUIRED

    @property
    def bounds(self) -> Bounds:
        return Bounds(self.min_value, self.max_value)

    @property
    def table_names(self) -> list[str]:
        """The names of the target table and the comparison table, if any."""
        comparison_tables = (
            [self.argument.partition(".")[0]]
            if self.rule == KS_TEST.name and self.argument
            else []
        )
        return [self.table_name, *comparison_tables]

    def required(self, parameter: str):
        """Return the value of a required parameter, or raise ValueError if it is not set."""
        if getattr(self, parameter) is None:
            raise ValueError(f"{self.rule} needs {parameter}")
        return getattr(self, parameter)


@dataclass(frozen=True, eq=False)
class SpecResult:
    """The result of evaluating one spec. It passed if there is no ``failure_type``.

    ``detail`` is an error message or a non-numeric value. ``evidence`` identifies the violating rows: either
    a check that finds them, or a DataFrame of their ``row_key`` and ``failed_value``.
    """

    failure_type: str | None = None
    checked_count: int | None = None
    failure_count: int | None = None
    observed: float | None = None
    detail: str | None = None
    evidence: RowCheck | DataFrame | None = None

    @property
    def status(self) -> str:
        return FAILED if self.failure_type else PASSED


def read_specs(
    specs_df: DataFrame, rules: Iterable[Rule] | None = None, tables: Sequence[str] = ()
) -> list[RuleSpec]:
    """Read specs from a DataFrame whose column names match the fields of :class:`RuleSpec`.

    The optional ``rules`` and ``tables`` filters are applied before collecting to the driver.
    """
    if rules is not None:
        specs_df = specs_df.filter(col("rule").isin([rule.name for rule in rules]))
    if tables:
        specs_df = specs_df.filter(col("table_name").isin(list(tables)))
    casts = [
        col(name).cast(dtype)
        for name, dtype in _SPEC_TYPES.items()
        if name in specs_df.columns
    ]
    return [RuleSpec(**row.asDict()) for row in specs_df.select(*casts).collect()]


def build_standard_specs(
    tables: Sequence[Table], contract_df: DataFrame | None = None
) -> list[RuleSpec]:
    """Build the standard specs for every column, plus an existence spec for each contract column that is missing."""
    column_keys = [column.label for column in list_columns(tables)]
    spec_args = [
        (*column_key, rule.name)
        for column_key in column_keys
        for rule in STANDARD_RULES
    ]

    if contract_df is not None:
        canonical_names = {table.name.lower(): table.name for table in tables}
        existing = {(table, column.lower()) for table, column in column_keys}
        filtered_df = contract_df.filter(
            lower("table_name").isin(list(canonical_names))
        )
        deduplicated_df = filtered_df.groupBy(
            lower("table_name"), lower("column_name")
        ).agg(F.min("column_name"))
        required = [
            (canonical_names[table], column)
            for table, _, column in deduplicated_df.collect()
        ]
        missing = [
            (table, column)
            for table, column in sorted(required)
            if (table, column.lower()) not in existing
        ]
        spec_args += [(*column_key, EXISTS.name) for column_key in missing]

    return [
        RuleSpec(spec_id, *args, lists=ListPolicy.OPTIONAL)
        for spec_id, args in enumerate(spec_args, start=1)
    ]
