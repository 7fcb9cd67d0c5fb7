"""Format validation results as records of twelve string columns for storage and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from assayer.functions.verdicts import (
    AGGREGATE,
    ERROR,
    ROW_LEVEL,
    SCHEMA,
    TYPE_MISMATCH,
    UNKNOWN,
)
from assayer.operators.frames import create_local_dataframe
from assayer.rules.catalog import describe_rule
from assayer.rules.specs import SpecResult
from assayer.rules.suite import SuiteResult
from assayer.runs import Run

RECORD_COLUMNS = (
    "Table",
    "Column",
    "Rule",
    "Rule_Display_Name",
    "Rule_Description",
    "Metric",
    "Status",
    "Failure_Type",
    "Failed_Value",
    "Failed_Row_ID",
    "Execution_ID",
    "Run_Timestamp",
)
RECORD_SCHEMA = ", ".join(f"`{name}` string" for name in RECORD_COLUMNS)

# Placeholder row IDs for failures that are not tied to a specific row.
PLACEHOLDER_ROW_IDS = {
    TYPE_MISMATCH: "Aggregate",
    AGGREGATE: "Aggregate",
    SCHEMA: "N/A",
    UNKNOWN: "N/A",
    ERROR: "N/A",
}
UNKNOWN_VALUE = "UnknownFailure"


def passed_records(result: SuiteResult, run: Run) -> DataFrame:
    """Return one record per spec that passed."""
    return _build_spec_records(result.of_type(None), run).drop("spec_id")


def error_records(result: SuiteResult, run: Run) -> DataFrame:
    """Return one record per failed spec, excluding row-level failures."""
    return _build_spec_records(result.of_type(*PLACEHOLDER_ROW_IDS), run).drop(
        "spec_id"
    )


def failed_records(result: SuiteResult, run: Run) -> DataFrame:
    """Return one record per violating row for each spec with a row-level failure."""
    failed = result.of_type(ROW_LEVEL)
    violations_df = failed.violations().selectExpr(
        "spec_id", "failed_value AS Failed_Value", "row_key AS Failed_Row_ID"
    )
    spec_records_df = _build_spec_records(failed, run).drop(
        "Failed_Value", "Failed_Row_ID"
    )
    return violations_df.join(broadcast(spec_records_df), "spec_id").select(
        *RECORD_COLUMNS
    )


def _build_spec_records(result: SuiteResult, run: Run) -> DataFrame:
    rows = []
    for spec, finding in result.findings.items():
        rule = describe_rule(spec.rule)
        metadata = (
            spec.table_name,
            spec.column_name,
            rule.name,
            rule.display_name,
            rule.description,
            rule.dimension,
        )
        outcome = (
            finding.status,
            finding.failure_type,
            _format_failed_value(finding),
            PLACEHOLDER_ROW_IDS.get(finding.failure_type),
        )
        rows.append(
            (spec.spec_id, *metadata, *outcome, run.execution_id, run.timestamp)
        )
    return create_local_dataframe(
        result.spark, rows, f"spec_id bigint, {RECORD_SCHEMA}"
    )


def _format_failed_value(finding: SpecResult) -> str | None:
    if finding.failure_type is None:
        return None
    if finding.detail is not None:
        return finding.detail
    return UNKNOWN_VALUE if finding.observed is None else str(finding.observed)
