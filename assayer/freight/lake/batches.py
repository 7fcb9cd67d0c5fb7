"""Batch jobs that load and describe the lake's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.cleaning.steps import CleaningProposal
from assayer.freight.data import BRONZE_TABLES, FreightData
from assayer.operators.frames import create_local_dataframe
from assayer.plans.ingest import ingest_lines
from assayer.plans.medallion import Medallion
from assayer.profiling.discovery import (
    describe_columns,
    compute_table_sizes,
    with_row_ids,
)
from assayer.rules.catalog import IN_SET
from assayer.rules.specs import ListPolicy, RuleSpec
from assayer.sources.declared import DeclaredField
from assayer.sources.lake import Lake
from assayer.user_rules.conditions import USER_RULE_SCHEMA

_PLAIN_NUMBER = "-?[0-9]+(?:[.][0-9]+)?"
FUEL_RECEIPTS_FILE = "fuel_receipts.2024.csv"
FUEL_RECEIPT_FIELDS = (
    DeclaredField("receipt_id", "bigint", "[0-9]{1,18}"),
    DeclaredField("depot_code", "string"),
    DeclaredField("bought_on", "date"),
    DeclaredField("litres", "double", _PLAIN_NUMBER),
    DeclaredField("amount_eur", "double", _PLAIN_NUMBER),
)

NO_STATUS_RULE = (
    1,
    "status IS NULL OR status = ''",
    "No status",
    "Every record says which state it is in.",
)


def fuel_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed fuel receipts into bronze, quarantine malformed ones, and return each line's outcome."""
    lines_df = (
        FreightData(spark, data_dir)
        .frame("landing_lines")
        .filter(col("file_name") == FUEL_RECEIPTS_FILE)
    )
    parsed_df = ingest_lines(
        lines_df,
        "raw_line",
        FUEL_RECEIPT_FIELDS,
        Lake.sandbox(spark).bronze,
        "fuel_receipts",
    )
    return parsed_df.drop("file_name", "raw_line")


def bronze_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of every table in the bronze schema after adding row IDs."""
    bronze = FreightData(spark, data_dir).register_bronze(Lake.sandbox(spark).bronze)
    return compute_table_sizes([with_row_ids(table) for table in bronze.open()])


def discovered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each bronze column with its type, same-named columns and a preview, as a reference for rule authors."""
    return describe_columns(
        FreightData(spark, data_dir).register_bronze(Lake.sandbox(spark).bronze).open()
    )


def build_status_pipeline(data: FreightData, lake: Lake) -> Medallion:
    """Build a pipeline that validates and normalises each table's status, and logs rows where it is missing."""
    return Medallion(
        lake,
        sources=data.bronze(),
        specs=[
            RuleSpec(spec_id, name, "status", IN_SET.name, lists=ListPolicy.CLOSED)
            for spec_id, name in enumerate(BRONZE_TABLES)
        ],
        proposals=[
            CleaningProposal(name, "status", "upper(trim(status))", "one spelling")
            for name in BRONZE_TABLES
        ],
        user_rules=create_local_dataframe(
            data.spark, [NO_STATUS_RULE], USER_RULE_SCHEMA
        ),
        approved=data.approved(),
    )


def medallion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from bronze to gold and return the row counts written by each stage."""
    pipeline = build_status_pipeline(FreightData(spark, data_dir), Lake.sandbox(spark))
    return pipeline.report(pipeline.run())
