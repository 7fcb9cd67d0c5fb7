"""Validate tables against rules and write the results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from assayer.isolation import map_concurrently, run_concurrently
from assayer.operators.frames import union_all
from assayer.plans.skips import SkipLog
from assayer.rules.lists import ApprovedValues
from assayer.rules.records import error_records, failed_records, passed_records
from assayer.rules.rows import RowCheck, with_failed_rules
from assayer.rules.specs import RuleSpec, build_standard_specs
from assayer.rules.suite import SuiteResult, run_suite
from assayer.runs import Run
from assayer.sources.lake import Schema, TableNames, sanitize_table_name

PASSED_TABLE = "dq_validation_passed"
FAILED_TABLE = "dq_validation_failed"
ERRORS_TABLE = "dq_validation_errors"
SUMMARY_TABLE = "suite_summary"
VIOLATIONS_TABLE = "suite_violations"


def validate_tables(
    source: Schema,
    results: Schema,
    tables: TableNames = None,
    contract: DataFrame | None = None,
    approved: ApprovedValues | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Run the four standard rules on every column of the tables, then write and return the validation records."""
    run = run or Run()
    opened_tables = SkipLog(results, "validate", run).open(source, tables)
    return write_validation_records(
        run_suite(
            source.spark,
            opened_tables,
            build_standard_specs(opened_tables, contract),
            approved,
        ),
        results,
        run,
    )


def validate_specs(
    source: Schema,
    results: Schema,
    specs: Sequence[RuleSpec],
    approved: ApprovedValues | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Run the configured specs for any catalog rules, then write and return the validation records."""
    run = run or Run()
    existing_names = source.table_names()
    required_names = {
        name
        for spec in specs
        for name in spec.table_names
        if sanitize_table_name(name) in existing_names
    }
    opened_tables = SkipLog(results, "validate", run).survivors(
        sorted(required_names), source.table
    )
    return write_validation_records(
        run_suite(source.spark, opened_tables, specs, approved), results, run
    )


def write_validation_records(
    suite_result: SuiteResult, results: Schema, run: Run | None = None
) -> DataFrame:
    """Overwrite the passed, failed and errors tables under one execution ID. Each record goes to exactly one table."""
    run = run or Run()
    record_builders = {
        PASSED_TABLE: passed_records,
        FAILED_TABLE: failed_records,
        ERRORS_TABLE: error_records,
    }
    return union_all(
        map_concurrently(
            suite_result.spark,
            record_builders,
            lambda name: results.overwrite(
                name, record_builders[name](suite_result, run)
            ),
        )
    )


def write_findings(suite_result: SuiteResult, results: Schema) -> DataFrame:
    """Overwrite the summary and violations tables, including tolerated violations, and return the summary."""
    summary_df, _ = run_concurrently(
        suite_result.spark,
        lambda: results.overwrite(SUMMARY_TABLE, suite_result.summary()),
        lambda: results.overwrite(VIOLATIONS_TABLE, suite_result.violations()),
    )
    return summary_df


def quarantine_rows(
    checks: Mapping[str, RowCheck], accepted: Schema, quarantine: Schema
) -> DataFrame:
    """Split the checked table into accepted and quarantined rows, and return the quarantined rows.

    Rows that pass every rule are written unchanged under the table's name. The rest go to
    ``<table>_quarantine`` with their comma-separated ``failed_rules`` and their ``failure_count``.
    """
    table = next(iter(checks.values())).column.table
    checked_df = with_failed_rules(checks)
    _, quarantined_df = run_concurrently(
        table.spark,
        lambda: accepted.overwrite(
            table.name,
            checked_df.filter("failure_count = 0").drop(
                "failed_rules", "failure_count"
            ),
        ),
        lambda: quarantine.overwrite(
            f"{table.name}_quarantine", checked_df.filter("failure_count > 0")
        ),
    )
    return quarantined_df
