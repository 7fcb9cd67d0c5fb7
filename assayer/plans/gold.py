"""Write user rule results to the gold log and maintain the dashboard tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import StringType, StructField, StructType

from assayer.isolation import run_concurrently
from assayer.operators.frames import create_local_dataframe, except_distinct
from assayer.operators.lookups import lookup_join
from assayer.operators.ordering import get_latest_rows
from assayer.plans.skips import SkipLog
from assayer.replies.proposals import validate_rule_replies
from assayer.rules.history import (
    RULE_KEYS,
    STATUS_SCHEMA,
    advance_statuses,
    to_log_schema,
    summarise_checks,
    summarise_runs,
    build_scorecard_from_checks,
)
from assayer.runs import Run
from assayer.sources.lake import Lake, Schema, TableNames
from assayer.sources.logs import EXECUTION_ID_COLUMN, RecordLog
from assayer.sources.merges import ShardedTable, hash_shard
from assayer.user_rules.conditions import (
    USER_METRIC,
    UserRuleResult,
    apply_user_rules,
    apply_validated_rules,
)

GOLD_LOG = "user_generated_rule_for_logging"
COVERAGE_LOG = "user_generated_rule_coverage"
DASHBOARD_TABLE = "user_generated_rule_saved_data_for_dashboard"
STATUS_TABLE = "rule_status"
STATUS_SHARDS = 8
CHECKS_TABLE = "rule_checks"
REPORTED_FILES = "reported_files"

# Column order must match what the dashboard expects.
DASHBOARD_COLUMNS = (
    "Column",
    "Execution_ID",
    "Failed_Row_ID",
    "Failed_Value",
    "Failure_Type",
    "Metric",
    "Rule",
    "Rule_Display_Name",
    "Run_Timestamp",
    "Status",
    "Table",
    "Rule_Description",
)


def log_user_rules(
    silver: Schema,
    gold: Schema,
    rules: DataFrame,
    tables: TableNames = None,
    run: Run | None = None,
) -> DataFrame:
    """Apply each rule to every table that has its columns; append the findings to the gold log and return them.

    Each rule gets its own execution ID. A separate coverage log records which tables each rule was applied to
    and why any rules were skipped.
    """
    run = run or Run()
    return log_findings(
        gold,
        apply_user_rules(rules, SkipLog(gold, "rule", run).open(silver, tables)),
        run,
    )


def log_rule_replies(
    silver: Schema,
    gold: Schema,
    replies: DataFrame,
    tables: TableNames = None,
    run: Run | None = None,
) -> DataFrame:
    """Apply and log rules from model replies, like :func:`log_user_rules`. Returned records include ``reply_id``."""
    run = run or Run()
    silver_tables = SkipLog(gold, "rule", run).open(silver, tables)
    result = apply_validated_rules(
        validate_rule_replies(replies, silver_tables), silver_tables
    )
    reply_ids_df = create_local_dataframe(
        gold.spark,
        result.execution_ids(run).items(),
        f"reply_id bigint, {EXECUTION_ID_COLUMN} string",
    )
    records = log_findings(gold, result, run)
    return lookup_join(records, reply_ids_df, [EXECUTION_ID_COLUMN]).select(
        "reply_id", *records.columns
    )


def log_findings(
    gold: Schema, result: UserRuleResult, run: Run, as_one_execution: bool = False
) -> DataFrame:
    """Append the result records and rule coverage to their logs, and return the stored records."""
    records, execution_ids = result.records(run), result.execution_ids(run).values()
    if as_one_execution:
        records, execution_ids = records.withColumn(
            EXECUTION_ID_COLUMN, lit(run.execution_id)
        ), [run.execution_id]
    coverage = result.coverage().withColumns(
        {"run_id": lit(run.execution_id), "run_at": lit(run.timestamp)}
    )
    if gold.has(COVERAGE_LOG):
        coverage = except_distinct(
            coverage, gold.read(COVERAGE_LOG).filter(col("run_id") == run.execution_id)
        )
    write_jobs = lambda: append_idempotent(
        gold, records, execution_ids
    ), lambda: gold.append(COVERAGE_LOG, coverage)
    return run_concurrently(gold.spark, *write_jobs)[0]


def append_idempotent(
    gold: Schema, records: DataFrame, execution_ids: Collection[str]
) -> DataFrame:
    """Append the records of the given executions to the gold log, and return the stored records.

    Records written by a previous attempt at the same executions are skipped. Files from other runs are
    never read, so the cost does not grow with the size of the log.
    """
    log = RecordLog(gold, GOLD_LOG)
    execution_filter = col(EXECUTION_ID_COLUMN).isin(list(execution_ids))
    existing_files = log.files_with(
        create_local_dataframe(gold.spark, zip(execution_ids), "id string")
    )
    if existing_files:
        records = records.exceptAll(
            log.read(existing_files).filter(execution_filter).select(*records.columns)
        )
    return log.read(existing_files | log.append(records)).filter(execution_filter)


def read_execution_records(gold: Schema, execution_ids_df: DataFrame) -> DataFrame:
    """Read all gold log records for the given execution IDs."""
    log = RecordLog(gold, GOLD_LOG)
    distinct_ids_df = execution_ids_df.toDF(EXECUTION_ID_COLUMN).distinct()
    return lookup_join(
        log.read(log.files_with(distinct_ids_df)),
        distinct_ids_df,
        [EXECUTION_ID_COLUMN],
        "left_semi",
    )


def set_up_lake(lake: Lake) -> None:
    """Create the five schemas and the dashboard table if they do not exist."""
    lake.create_schemas()
    dashboard_schema = StructType(
        [StructField(name, StringType()) for name in DASHBOARD_COLUMNS]
    )
    lake.validation.create_table(DASHBOARD_TABLE, dashboard_schema)


def load_dashboard(lake: Lake, log_df: DataFrame) -> DataFrame:
    """Append new, deduplicated user rule records from the log to the dashboard table, and return the table.

    Only dashboard files containing the same executions are checked for existing records.
    """
    set_up_lake(lake)
    user_records = to_log_schema(log_df).filter(col("metric") == USER_METRIC)
    renamed_df = user_records.withColumnsRenamed(
        {"table_name": "Table", "column_name": "Column"}
    )
    dashboard = RecordLog(lake.validation, DASHBOARD_TABLE)
    existing_df = dashboard.read(
        dashboard.files_with(renamed_df.select(EXECUTION_ID_COLUMN))
    )
    dashboard.append(
        except_distinct(renamed_df.select(*DASHBOARD_COLUMNS), existing_df)
    )
    return lake.validation.read(DASHBOARD_TABLE)


def refresh_reports(lake: Lake) -> DataFrame:
    """Incrementally load new gold log executions into the dashboard and status tables, and return the scorecard.

    Log files are marked as reported last, and every earlier step is safe to retry.
    """
    gold = lake.gold
    log = RecordLog(lake.gold, GOLD_LOG)
    new_files = log.files_missing_from(REPORTED_FILES)
    records = to_log_schema(
        read_execution_records(gold, log.read(new_files).select(EXECUTION_ID_COLUMN))
    )
    load_dashboard(lake, records)
    merge_rule_statuses(gold, summarise_runs(records))
    checks = gold.append(
        CHECKS_TABLE,
        summarise_checks(records).withColumn("reported_at", current_timestamp()),
    )
    gold.append(REPORTED_FILES, log.as_rows(new_files))
    return build_scorecard_from_checks(
        get_latest_rows(checks, ["execution_id", *RULE_KEYS], ["reported_at"])
    )


def merge_rule_statuses(gold: Schema, run_summaries: DataFrame) -> DataFrame:
    """Upsert complete runs from :func:`~assayer.rules.history.summarise_runs` into the status table, and return it.

    The merge is idempotent, and batches may arrive in any order.
    """
    status_table = ShardedTable(
        gold,
        STATUS_TABLE,
        StructType.fromDDL(STATUS_SCHEMA),
        hash_shard(RULE_KEYS, STATUS_SHARDS),
    )
    status_table.merge(run_summaries, advance_statuses)
    return status_table.read()
