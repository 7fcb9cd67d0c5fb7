"""Table-level cleaning jobs from bronze to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.cleaning.proposals import propose_cleaning
from assayer.cleaning.steps import SKIPPED, clean_table, read_proposals
from assayer.freight.data import FreightData
from assayer.isolation import map_concurrently
from assayer.plans.clean import clean_from_replies, clean_to_silver
from assayer.rules.catalog import ROW_RULES
from assayer.rules.specs import read_specs
from assayer.rules.suite import run_suite
from assayer.sources.lake import Lake
from assayer.tables import list_columns

_LOG_COLUMNS = (
    *("table_name", "column_name", "status", "rule"),
    *(
        f"pre_stats.`{metric}` AS pre_{metric}"
        for metric in ("count", "distinct", "nulls")
    ),
    *(
        f"post_stats.`{metric}` AS post_{metric}"
        for metric in ("count", "distinct", "nulls")
    ),
)


def proposed_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose at most one cleaning action per bronze column, with the number of rows it would affect."""
    return propose_cleaning(list_columns(FreightData(spark, data_dir).bronze()))


def silver_cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables using the latest proposal per column, and return before/after counts."""
    data = FreightData(spark, data_dir)
    lake = Lake.sandbox(spark)
    log = clean_to_silver(
        data.register_bronze(lake.bronze),
        lake.silver,
        lake.metadata,
        data.frame("cleaning_rules"),
    )
    return log.selectExpr(*_LOG_COLUMNS, "reason_if_skipped")


def replied_cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables using the latest LLM response per column, and return before/after counts."""
    data = FreightData(spark, data_dir)
    lake = Lake.sandbox(spark)
    bronze = data.register_bronze(lake.bronze)
    log = clean_from_replies(
        bronze, lake.silver, lake.metadata, data.frame("bronze_replies")
    )
    key_cols = _LOG_COLUMNS[:2]
    detail_cols = _LOG_COLUMNS[2:]
    return log.selectExpr(
        *key_cols,
        "proposal_id AS reply_id",
        *detail_cols,
        "changed_rows",
        "reason_if_skipped",
    )


def self_cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables using profile-based proposals, and return the log without skipped columns."""
    data = FreightData(spark, data_dir)
    lake = Lake.sandbox(spark)
    bronze = data.register_bronze(lake.bronze)
    log = clean_to_silver(
        bronze,
        lake.silver,
        lake.metadata,
        profile_skipped=False,
        approved=data.approved(),
    )
    return log.filter(log.status != SKIPPED).selectExpr(*_LOG_COLUMNS, "changed_rows")


def cleaning_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the cleaning proposals and compare before/after violation counts for each configured row rule."""
    data = FreightData(spark, data_dir)
    bronze, approved = data.bronze(), data.approved()
    specs = read_specs(data.frame("rule_specs"), ROW_RULES)
    proposals = read_proposals(data.frame("cleaning_rules"), bronze)
    cleaned = map_concurrently(
        spark, bronze, lambda table: clean_table(table, proposals).cleaned
    )
    before, after = map_concurrently(
        spark,
        (bronze, cleaned),
        lambda tables: run_suite(spark, tables, specs, approved),
    )
    return before.compared_with(after)
