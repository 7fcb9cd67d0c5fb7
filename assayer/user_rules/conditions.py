"""Apply user-defined conditions, which are true for failing rows, to every table with the required columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from assayer.functions.sql_text import escape_variable_substitution
from assayer.functions.verdicts import ERROR, FAILED, PASSED, RULE_FAILED
from assayer.isolation import (
    attempt_each,
    attempt_batch_with_bisection,
    get_root_cause_message,
    map_concurrently,
)
from assayer.operators.frames import empty_like, create_local_dataframe, union_all
from assayer.rules.records import RECORD_COLUMNS, RECORD_SCHEMA
from assayer.rules.rows import RowCheck, count_failures, failing_rows
from assayer.runs import Run
from assayer.tables import Table, TableColumn, group_by_key
from assayer.user_rules.guard import ACCEPTED, EXECUTION_POLICY, validate_rules

USER_METRIC = "User Generated Rule"
USER_RULE_SCHEMA = (
    "rule_id bigint, rule string, rule_display_name string, rule_description string"
)
SKIPPED = "Skipped"


@dataclass(frozen=True)
class RuleOutcome:
    """The outcome of one rule on one table. ``table`` is None if the rule was skipped."""

    rule: Row
    status: str
    table: Table | None = None
    failing_rows: int | None = None
    detail: str | None = None


@dataclass(frozen=True)
class UserRuleResult:
    """The outcomes of a set of rules. Failing rows are evaluated lazily in Spark."""

    spark: SparkSession
    applications: Sequence[RuleOutcome]

    def coverage(self) -> DataFrame:
        """Report which tables each rule was applied to, and the reason for each skipped rule."""
        rows = [
            (
                outcome.rule.rule_id,
                outcome.table and outcome.table.name,
                outcome.status,
                outcome.failing_rows,
                outcome.detail,
            )
            for outcome in self.applications
        ]
        schema = "rule_id bigint, table_name string, status string, failing_rows bigint, detail string"
        return create_local_dataframe(self.spark, rows, schema)

    def execution_ids(self, run: Run) -> dict[int, str]:
        """Map each ``rule_id`` to the execution ID it is logged under, derived from the run's ID."""
        return {
            outcome.rule.rule_id: _execution_id(outcome.rule, run)
            for outcome in self.applications
        }

    def records(self, run: Run) -> DataFrame:
        """Return one record per failing row and required column, plus one per table on which a rule passed."""
        failed = [outcome for outcome in self.applications if outcome.status == FAILED]
        record_dfs = [
            self._headers(
                [outcome for outcome in self.applications if outcome.status == PASSED],
                run,
            )
        ]
        for table, table_outcomes in group_by_key(
            failed, lambda outcome: outcome.table
        ).items():
            checks = [
                check
                for outcome in table_outcomes
                for check in _build_column_checks(outcome.rule, table)
            ]
            violations_df = failing_rows(checks).selectExpr(
                "rule_id",
                "column_name AS `Column`",
                "failed_value AS Failed_Value",
                "string(row_key) AS Failed_Row_ID",
            )
            rule_metadata_df = self._headers(table_outcomes, run).drop(
                "Column", "Failed_Value", "Failed_Row_ID"
            )
            record_dfs.append(
                violations_df.join(broadcast(rule_metadata_df), "rule_id")
            )
        return union_all(record_dfs).select(*sorted(RECORD_COLUMNS))

    def _headers(self, outcomes: Sequence[RuleOutcome], run: Run) -> DataFrame:
        rows = []
        for outcome in outcomes:
            rule = outcome.rule
            failure_type = RULE_FAILED if outcome.status == FAILED else None
            column_label = _required_columns(rule, outcome.table)[0].label
            rule_info = (
                rule.rule,
                rule.rule_display_name,
                rule.rule_description,
                USER_METRIC,
            )
            run_info = (_execution_id(rule, run), run.timestamp)
            rows.append(
                (
                    rule.rule_id,
                    *column_label,
                    *rule_info,
                    outcome.status,
                    failure_type,
                    None,
                    None,
                    *run_info,
                )
            )
        return create_local_dataframe(
            self.spark, rows, f"rule_id bigint, {RECORD_SCHEMA}"
        )


def apply_user_rules(rules_df: DataFrame, tables: Sequence[Table]) -> UserRuleResult:
    """Validate the rules, then count their failing rows with one scan per table.

    A rule that cannot be evaluated on a table is reported as an error there, without affecting other rules or tables.
    """
    return apply_validated_rules(
        validate_rules(rules_df, tables, EXECUTION_POLICY).withColumn(
            "condition", col("rule")
        ),
        tables,
    )


def apply_validated_rules(
    rules_df: DataFrame, tables: Sequence[Table]
) -> UserRuleResult:
    """Like :func:`apply_user_rules`, for already validated rules with the SQL to evaluate in ``condition``."""
    validated_rules = rules_df.collect()
    outcomes = [
        RuleOutcome(
            rule,
            SKIPPED,
            detail="no_table" if rule.verdict == ACCEPTED else rule.verdict,
        )
        for rule in validated_rules
        if not rule.eligible_tables
    ]
    for table_outcomes in map_concurrently(
        rules_df.sparkSession,
        tables,
        lambda table: _apply_rules_to_table(table, validated_rules),
    ):
        outcomes += table_outcomes
    return UserRuleResult(rules_df.sparkSession, outcomes)


def _apply_rules_to_table(
    table: Table, validated_rules: Sequence[Row]
) -> list[RuleOutcome]:
    eligible_rules = [
        rule
        for rule in validated_rules
        if table.name.lower() in (rule.eligible_tables or ())
    ]
    # A dry run on an empty DataFrame catches most errors, which avoids retrying the shared scan.
    empty_df = empty_like(table.frame)
    dry_runs = attempt_each(
        table.spark,
        eligible_rules,
        lambda rule: empty_df.filter(_condition_sql(rule)).collect(),
    )
    count_attempts = attempt_batch_with_bisection(
        table.spark,
        [dry_run.item for dry_run in dry_runs if dry_run.error is None],
        lambda rules: count_failures(
            [_build_column_checks(rule, table)[0] for rule in rules]
        ),
    )
    return [
        (
            RuleOutcome(
                attempt.item, ERROR, table, detail=get_root_cause_message(attempt.error)
            )
            if attempt.error is not None
            else RuleOutcome(
                attempt.item,
                FAILED if attempt.result.failed else PASSED,
                table,
                attempt.result.failed,
            )
        )
        for attempt in [dry_run for dry_run in dry_runs if dry_run.error is not None]
        + count_attempts
    ]


def _condition_sql(rule: Row) -> str:
    return escape_variable_substitution(rule.condition)


def _required_columns(rule: Row, table: Table) -> list[TableColumn]:
    return [
        column
        for column in table.columns()
        if column.name.lower() in rule.required_columns
    ]


def _build_column_checks(rule: Row, table: Table) -> list[RowCheck]:
    is_failing = expr(_condition_sql(rule))
    rule_id = lit(rule.rule_id).cast("bigint")
    return [
        RowCheck(
            column,
            is_failing,
            {"rule_id": rule_id, "failed_value": column.as_text().value},
            checks_nulls=True,
        )
        for column in _required_columns(rule, table)
    ]


def _execution_id(rule: Row, run: Run) -> str:
    return run.part(f"rule {rule.rule_id}").execution_id
