"""Reports built from the rule execution log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.freight.data import FreightData
from assayer.freight.limits import SECOND_HALF_START
from assayer.plans.gold import load_dashboard, merge_rule_statuses
from assayer.rules.catalog import STANDARD_RULES, enrich_results
from assayer.rules.history import build_monthly_scorecard, summarise_runs
from assayer.session import pin
from assayer.sources.lake import Lake


def enriched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each log record with its rule's display name, quality dimension and description."""
    enriched_df = enrich_results(
        FreightData(spark, data_dir).frame("rule_log"), STANDARD_RULES
    )
    passthrough_columns = (
        "execution_id",
        "table_name",
        "column_name",
        "rule",
        "status",
        "failed_row_id",
    )
    return enriched_df.select(
        *passthrough_columns, "rule_display_name", "metric", "rule_description"
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's monthly pass rate and failing row count."""
    return build_monthly_scorecard(FreightData(spark, data_dir).frame("rule_log"))


def dashboard_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log's user-rule records into the dashboard table of a new sandbox lake."""
    return load_dashboard(
        Lake.sandbox(spark), FreightData(spark, data_dir).frame("rule_log")
    )


def current_rule_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's latest status per table and whether it regressed in the latest run.

    The latest half-year is merged first so the table is usable immediately; older runs are then backfilled.
    """
    gold = Lake.sandbox(spark).gold
    runs_df = pin(summarise_runs(FreightData(spark, data_dir).frame("rule_log")))
    is_recent = col("last_run") >= SECOND_HALF_START
    merge_rule_statuses(gold, runs_df.filter(is_recent))
    return merge_rule_statuses(gold, runs_df.filter(~is_recent)).drop(
        "previous_execution_id", "previous_run"
    )
