"""Build scorecards and each rule's current status from the log of previous rule runs.

The log has the twelve record columns in lower case, with ``table_name`` and ``column_name``. A run (also
called a check) is the set of log records with the same ``execution_id``, ``table_name`` and ``rule``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lead,
    row_number,
    substring,
    when,
)

from assayer.functions.verdicts import (
    ERROR,
    FAILED,
    PASSED,
    ROW_LEVEL,
    RULE_FAILED,
    UNKNOWN,
    status,
)

RULE_KEYS = ("table_name", "rule")
STATUS_SCHEMA = """
    table_name string, rule string, execution_id string, last_run string, status string,
    previous_execution_id string, previous_run string, previous_status string, regressed boolean
"""


def to_log_schema(records: DataFrame) -> DataFrame:
    """Rename validation or gold record columns to match the log schema. A log is returned unchanged."""
    lowercase_df = records.toDF(*[name.lower() for name in records.columns])
    return lowercase_df.withColumnsRenamed(
        {"table": "table_name", "column": "column_name"}
    )


def summarise_log(log: DataFrame) -> DataFrame:
    """Return the record count, execution count and last run time per table, metric and status."""
    execution_counts = log.groupBy(
        "table_name", "metric", "status", "execution_id", "run_timestamp"
    ).count()
    return execution_counts.groupBy("table_name", "metric", "status").agg(
        F.sum("count").alias("records"),
        count_distinct("execution_id").alias("executions"),
        F.max("run_timestamp").alias("last_run"),
    )


def build_monthly_scorecard(log: DataFrame) -> DataFrame:
    """Return total, passed and errored check counts, failing rows and pass rate per table and month.

    Each check is assigned to the month of its latest record and contributes its count of distinct
    failing rows. Duplicate records do not affect the result.
    """
    return build_scorecard_from_checks(summarise_checks(log))


def summarise_checks(log: DataFrame) -> DataFrame:
    """Aggregate the log to one row per check with its month, pass and error flags, and failing row count."""
    failure_type = col("failure_type")
    failed_row_id = when(
        failure_type.isin(ROW_LEVEL, RULE_FAILED), col("failed_row_id")
    )
    return log.groupBy("execution_id", *RULE_KEYS).agg(
        substring(F.max("run_timestamp"), 1, len("yyyy-MM")).alias("run_month"),
        (count_if(col("status") == FAILED) == 0).alias("passed"),
        (count_if(failure_type.isin(ERROR, UNKNOWN)) > 0).alias("erred"),
        count_distinct(failed_row_id).alias("failing_rows"),
    )


def build_scorecard_from_checks(checks: DataFrame) -> DataFrame:
    monthly_totals = checks.groupBy("table_name", "run_month").agg(
        count("*").alias("checks"),
        count_if("passed").alias("passed_checks"),
        count_if("erred").alias("error_checks"),
        F.sum("failing_rows").alias("failing_rows"),
    )
    return monthly_totals.withColumn("pass_rate", col("passed_checks") / col("checks"))


def summarise_runs(log: DataFrame) -> DataFrame:
    """Return one row per run with its latest timestamp as ``last_run``. ``status`` is Failed if any record failed."""
    outcomes = log.select(
        *RULE_KEYS, "execution_id", "run_timestamp", "status"
    ).distinct()
    return outcomes.groupBy(*RULE_KEYS, "execution_id").agg(
        F.max("run_timestamp").alias("last_run"),
        status(count_if(col("status") == FAILED) == 0),
    )


def advance_statuses(statuses: DataFrame, runs: DataFrame) -> DataFrame:
    """Merge new ``runs`` into ``statuses``, keeping the latest and previous run for each rule.

    Both runs are stored with their timestamps, so out-of-order and duplicate runs are handled correctly.
    """
    stored_runs = statuses.selectExpr(
        *RULE_KEYS,
        """stack(2, execution_id, last_run, status, previous_execution_id, previous_run, previous_status)
           AS (execution_id, last_run, status)""",
    ).filter("execution_id IS NOT NULL")
    recency_window = Window.partitionBy(*RULE_KEYS).orderBy(
        desc("last_run"), desc("execution_id")
    )
    # Spark applies the top-2 limit in each task before the shuffle, so this scales to any number of runs per rule.
    ranked = (
        stored_runs.unionByName(runs)
        .distinct()
        .withColumn("place", row_number().over(recency_window))
    )
    previous_run_columns = {
        "previous_execution_id": lead("execution_id").over(recency_window),
        "previous_run": lead("last_run").over(recency_window),
        "previous_status": lead("status").over(recency_window),
    }
    latest = (
        ranked.filter("place <= 2")
        .withColumns(previous_run_columns)
        .filter("place = 1")
        .drop("place")
    )
    return latest.withColumn(
        "regressed",
        (col("status") == FAILED) & col("previous_status").eqNullSafe(PASSED),
    )
