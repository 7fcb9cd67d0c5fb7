"""Apply one proposed cleaning expression per column and log the outcome for every column."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import DoubleType, FloatType, NullType

from assayer.cleaning.calls import called_expression
from assayer.cleaning.expressions import checked_expression, is_noop_expression
from assayer.isolation import attempt_batch_with_bisection, get_root_cause_message
from assayer.operators.cells import LABEL_COLUMNS, collect_by_column
from assayer.operators.distinct import compute_column_statistics
from assayer.operators.frames import any_of, create_local_dataframe
from assayer.operators.ordering import get_latest_rows
from assayer.runs import Run
from assayer.tables import Table, TableColumn

CLEANED = "Cleaned"
SKIPPED = "Skipped"
FAILED = "Failed"
NO_PROPOSAL = "No AI response"

_STATS_SCHEMA = (
    "struct<count: bigint, `distinct`: bigint, nulls: bigint, min: string, max: string>"
)
LOG_SCHEMA = f"""
    table_name string, saved_table_name string, column_name string, data_type string, status string, rule string,
    description string, pre_stats {_STATS_SCHEMA}, post_stats {_STATS_SCHEMA}, reason_if_skipped string,
    run_at string, changed_rows bigint, proposal_id bigint
"""


@dataclass(frozen=True)
class CleaningProposal:
    """A proposed cleaning expression for one column. A null or ``None`` expression leaves the column unchanged.

    The expression is parsed as SQL, or as PySpark syntax if ``in_call_form`` is set.
    """

    table_name: str
    column_name: str
    cleaning_expression: str | None
    description: str | None = None
    reason_if_skipped: str | None = None
    proposal_id: int | None = None
    in_call_form: bool = False


@dataclass(frozen=True)
class CleaningStep:
    """The cleaning outcome for one column. ``reason`` explains why it was skipped or failed."""

    column: TableColumn
    status: str
    rule: str | None = None
    description: str | None = None
    reason: str | None = None
    changed_rows: int | None = None
    proposal_id: int | None = None


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned table and one cleaning step per column."""

    cleaned: Table
    steps: Sequence[CleaningStep]


def read_proposals(
    proposals_df: DataFrame, tables: Sequence[Table]
) -> list[CleaningProposal]:
    """Collect the proposal for each column of the tables, keeping the highest ``proposal_id`` if IDs are present."""
    table_filters = [
        (col("table_name") == table.name) & col("column_name").isin(table.frame.columns)
        for table in tables
    ]
    available_fields = [
        name
        for name in CleaningProposal.__annotations__
        if name in proposals_df.columns
    ]
    filtered_df = proposals_df.filter(any_of([lit(False), *table_filters])).select(
        *available_fields
    )
    latest_df = get_latest_rows(
        filtered_df,
        LABEL_COLUMNS,
        ["proposal_id"] if "proposal_id" in available_fields else [],
    )
    return [CleaningProposal(**row.asDict()) for row in latest_df.collect()]


def _force_evaluation(frame: DataFrame) -> None:
    frame.write.format("noop").mode("overwrite").save()


def clean_table(
    table: Table,
    proposals: Sequence[CleaningProposal],
    writer: Callable[[DataFrame], DataFrame] | None = None,
) -> CleaningResult:
    """Apply the proposals in column order, so each expression sees earlier results. No rows are dropped.

    ``writer`` writes the cleaned rows and returns them as stored. Changes are counted during the write, so each
    expression runs once. If the write fails, the failing expressions are isolated and it is retried without them.
    """
    proposals_by_column = {
        proposal.column_name: proposal
        for proposal in proposals
        if proposal.table_name == table.name
    }
    backup_names = {
        column: f"_before_{index}" for index, column in enumerate(table.columns())
    }
    errors: dict[TableColumn, Exception] = {}
    while True:
        df, steps = _plan_cleaning(table, proposals_by_column, backup_names, errors)
        cleaned_columns = {
            backup_names[step.column]: step.column
            for step in steps
            if step.status == CLEANED
        }
        change_metrics = [
            count_if(_value_changed(col(name), column, df)).alias(name)
            for name, column in cleaned_columns.items()
        ]
        observation = Observation()
        observed_df = df.observe(observation, *change_metrics) if change_metrics else df
        try:
            stored_df = (writer or _force_evaluation)(
                observed_df.drop(*backup_names.values())
            )
        except Exception:
            new_errors = _find_failing_expressions(
                df, [step for step in steps if step.status == CLEANED]
            )
            if not new_errors:
                raise
            errors |= new_errors
            continue
        change_counts = observation.get if change_metrics else {}
        return CleaningResult(
            replace(
                table, frame=stored_df if writer else df.drop(*backup_names.values())
            ),
            [
                replace(step, changed_rows=change_counts.get(backup_names[step.column]))
                for step in steps
            ],
        )


def _plan_cleaning(
    table: Table,
    proposals: Mapping[str, CleaningProposal],
    backup_names: Mapping[TableColumn, str],
    errors: Mapping[TableColumn, Exception],
) -> tuple[DataFrame, list[CleaningStep]]:
    """Build the cleaning steps and a DataFrame with both cleaned and original columns, without reading any data."""
    df = table.frame.withColumns(
        {name: column.value for column, name in backup_names.items()}
    )
    steps = []
    for column in backup_names:
        proposal = proposals.get(column.name) or CleaningProposal(
            *column.label, None, reason_if_skipped=NO_PROPOSAL
        )
        step = CleaningStep(
            column, CLEANED, proposal.cleaning_expression, proposal.description
        )
        if is_noop_expression(step.rule):
            step = CleaningStep(column, SKIPPED, reason=proposal.reason_if_skipped)
        elif column in errors:
            step = replace(
                step, status=FAILED, reason=get_root_cause_message(errors[column])
            )
        else:
            parse_expression = (
                called_expression if proposal.in_call_form else checked_expression
            )
            try:
                df = _replaced(df, column, parse_expression(step.rule, table))
            except Exception as error:
                step = replace(
                    step, status=FAILED, reason=get_root_cause_message(error)
                )
        steps.append(replace(step, proposal_id=proposal.proposal_id))
    return df, steps


def _find_failing_expressions(
    frame: DataFrame, steps: Sequence[CleaningStep]
) -> dict[TableColumn, Exception]:
    """Return runtime errors by column. Omit expressions that may depend on an earlier failure, so they are retried."""

    def evaluate(batch: Sequence[CleaningStep]) -> Sequence[CleaningStep]:
        _force_evaluation(frame.select(*[step.column.value for step in batch]))
        return batch

    failures = [
        attempt
        for attempt in attempt_batch_with_bisection(frame.sparkSession, steps, evaluate)
        if attempt.error
    ]
    return {
        failure.item.column: failure.error
        for index, failure in enumerate(failures)
        if not any(
            earlier.item.column.name.lower() in failure.item.rule.lower()
            for earlier in failures[:index]
        )
    }


def _replaced(frame: DataFrame, column: TableColumn, expression: Column) -> DataFrame:
    """Replace a column with an expression. Cast an untyped NULL to the original type, as NullType cannot be written."""
    updated_df = frame.withColumn(column.name, expression)
    if updated_df.schema[column.name].dataType == NullType():
        return frame.withColumn(column.name, expression.cast(column.data_type))
    return updated_df


def _value_changed(
    original: Column, column: TableColumn, cleaned_df: DataFrame
) -> Column:
    """Check whether cleaning changed a value's string form. For the same scalar type, only signed zeros need a cast."""
    text_differs = ~original.cast("string").eqNullSafe(column.as_text().value)
    if cleaned_df.schema[column.name].dataType != column.data_type or column.is_nested:
        return text_differs
    value_differs = ~original.eqNullSafe(column.value)
    return (
        value_differs | original.eqNullSafe(0) & text_differs
        if column.data_type in (DoubleType(), FloatType())
        else value_differs
    )


def measure(columns: Sequence[TableColumn]) -> dict[TableColumn, Row]:
    """Collect the column statistics reported in the cleaning log."""
    return (
        collect_by_column(compute_column_statistics(columns), columns)
        if columns
        else {}
    )


def build_cleaning_log(
    result: CleaningResult, pre_stats: Mapping[TableColumn, Row], run: Run
) -> DataFrame:
    """Return one row per column with its ``pre_stats`` and, if cleaned, ``post_stats``. Empty tables yield no rows."""
    source_columns = [step.column for step in result.steps if step.status == CLEANED]
    cleaned_columns = {
        column: result.cleaned.column(column.name) for column in source_columns
    }
    stats_by_column = {**pre_stats, **measure(list(cleaned_columns.values()))}

    def get_stats(column: TableColumn | None) -> tuple | None:
        row: Row | None = stats_by_column.get(column)
        return row and (
            row.value_count,
            row.distinct_count,
            row.null_count,
            row.lowest,
            row.highest,
        )

    table_name = result.cleaned.name
    rows = [
        (
            table_name,
            table_name,
            step.column.name,
            step.column.type_name,
            step.status,
            step.rule,
            step.description,
        )
        + (
            get_stats(step.column),
            get_stats(cleaned_columns.get(step.column)),
            step.reason,
            run.timestamp,
        )
        + (step.changed_rows, step.proposal_id)
        for step in result.steps
    ]
    is_empty = any(
        row.value_count + row.null_count == 0 for row in stats_by_column.values()
    )
    return create_local_dataframe(
        result.cleaned.spark, [] if is_empty else rows, LOG_SCHEMA
    )
