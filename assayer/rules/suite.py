"""Run a suite of specs across tables, batching scans and isolating failures per spec."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from assayer.functions.verdicts import ERROR, SCHEMA
from assayer.isolation import (
    attempt_batch_with_bisection,
    get_root_cause_message,
    map_concurrently,
)
from assayer.operators.frames import create_local_dataframe, union_all
from assayer.rules.catalog import CATALOG
from assayer.rules.evaluation import EVALUATIONS, Evaluation, Target, find_column
from assayer.rules.lists import ApprovedValues
from assayer.rules.rows import RowCheck, failing_rows
from assayer.rules.specs import SpecResult, RuleSpec
from assayer.tables import MissingColumnError, Table, group_by_key

SUMMARY_SCHEMA = """
    spec_id bigint, table_name string, column_name string, rule string, status string, failure_type string,
    checked_count bigint, failure_count bigint, observed double, detail string
"""
COMPARISON_SCHEMA = """
    spec_id bigint, table_name string, column_name string, rule string,
    status_before string, failures_before bigint, status_after string, failures_after bigint
"""
VIOLATION_SCHEMA = "spec_id bigint, table_name string, column_name string, row_key string, failed_value string"


@dataclass(frozen=True)
class SuiteResult:
    """The findings of a suite run, one per spec. Violating rows stay in Spark until requested."""

    spark: SparkSession
    findings: Mapping[RuleSpec, SpecResult]

    def of_type(self, *failure_types: str | None) -> SuiteResult:
        """Filter the findings by failure type; None selects the specs that passed."""
        filtered = {
            spec: finding
            for spec, finding in self.findings.items()
            if finding.failure_type in failure_types
        }
        return replace(self, findings=filtered)

    def summary(self) -> DataFrame:
        """Return one row per spec; ``detail`` holds the error message if the spec could not be evaluated."""
        rows = [
            (
                spec.spec_id,
                spec.table_name,
                spec.column_name,
                spec.rule,
                finding.status,
                finding.failure_type,
            )
            + (
                finding.checked_count,
                finding.failure_count,
                finding.observed,
                finding.detail,
            )
            for spec, finding in self.findings.items()
        ]
        return create_local_dataframe(self.spark, rows, SUMMARY_SCHEMA)

    def compared_with(self, later: SuiteResult) -> DataFrame:
        """Return one row per spec with its status and failure count in this run and a later run of the same specs."""
        rows = [
            (spec.spec_id, spec.table_name, spec.column_name, spec.rule)
            + (
                finding.status,
                finding.failure_count,
                later.findings[spec].status,
                later.findings[spec].failure_count,
            )
            for spec, finding in self.findings.items()
        ]
        return create_local_dataframe(self.spark, rows, COMPARISON_SCHEMA)

    def violations(self) -> DataFrame:
        """Return one row per spec and violating row, including violations within tolerance.

        Columns with no violations are not rescanned.
        """
        checks, violation_dfs = [], []
        for spec, finding in self.findings.items():
            spec_id = lit(spec.spec_id)
            if isinstance(finding.evidence, RowCheck):
                failed_value = finding.evidence.column.as_text().value
                checks.append(
                    finding.evidence.reporting(
                        spec_id=spec_id, failed_value=failed_value
                    )
                )
            elif finding.evidence is not None:
                violation_dfs.append(
                    finding.evidence.withColumns(
                        {"spec_id": spec_id, "column_name": lit(spec.column_name)}
                    )
                )
        violation_dfs += [
            failing_rows(batch)
            for batch in group_by_key(checks, lambda check: check.column.table).values()
        ]

        empty_df = create_local_dataframe(self.spark, [], VIOLATION_SCHEMA)
        casts = [col(field.name).cast(field.dataType) for field in empty_df.schema]
        return union_all([empty_df, *[df.select(*casts) for df in violation_dfs]])


def run_suite(
    spark: SparkSession,
    tables: Sequence[Table],
    specs: Sequence[RuleSpec],
    approved: ApprovedValues | None = None,
) -> SuiteResult:
    """Evaluate every spec. A missing table or column is reported as a Schema failure, any other exception as Error."""
    tables_by_name = {table.name: table for table in tables}
    approved = approved or ApprovedValues.of(spark, {})
    findings = {spec: _prepare_target(spec, tables_by_name, approved) for spec in specs}

    def evaluate_batch(targets: Sequence[Target]) -> list[SpecResult]:
        return _get_evaluation(targets[0].spec).judge(targets)

    pending = [target for target in findings.values() if isinstance(target, Target)]
    batches = group_by_key(
        pending,
        lambda target: (target.column.table, _get_evaluation(target.spec).judge),
    ).values()
    for attempts in map_concurrently(
        spark,
        batches,
        lambda batch: attempt_batch_with_bisection(spark, batch, evaluate_batch),
    ):
        for attempt in attempts:
            findings[attempt.item.spec] = attempt.result or SpecResult(
                ERROR, detail=get_root_cause_message(attempt.error)
            )
    return SuiteResult(spark, findings)


def _get_evaluation(spec: RuleSpec) -> Evaluation:
    if spec.rule not in CATALOG:
        raise ValueError(f"{spec.rule} is not in the rule catalog")
    return EVALUATIONS[CATALOG[spec.rule]]


def _prepare_target(
    spec: RuleSpec, tables: Mapping[str, Table], approved: ApprovedValues
) -> Target | SpecResult:
    try:
        target = Target(
            spec,
            find_column(tables, spec.table_name, spec.column_name),
            tables,
            approved,
        )
        prepared = _get_evaluation(spec).prepare(target)
    except MissingColumnError as error:
        return SpecResult(SCHEMA, detail=get_root_cause_message(error))
    except Exception as error:
        return SpecResult(ERROR, detail=get_root_cause_message(error))
    return (
        prepared
        if isinstance(prepared, SpecResult)
        else replace(target, prepared=prepared)
    )
