"""Build LLM requests and parse types, roles, anomalies, cleaning expressions and rules from the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.freight.data import FreightData
from assayer.plans.metadata import (
    check_types_from_replies,
    detect_anomalies_from_replies,
    label_columns_from_replies,
    store_anomaly_requests,
    store_model_requests,
)
from assayer.replies.proposals import parse_cleaning_proposals, parse_rule_proposals
from assayer.sources.lake import Lake


def questions_on_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store LLM requests for the bronze tables, each with the data profile it needs as context."""
    lake = Lake.sandbox(spark)
    return store_model_requests(
        FreightData(spark, data_dir).register_bronze(lake.bronze), lake.metadata
    )


def sampled_anomaly_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an anomaly detection request for each bronze column, using values from its table's sample."""
    lake = Lake.sandbox(spark)
    return store_anomaly_requests(
        FreightData(spark, data_dir).register_bronze(lake.bronze), lake.metadata
    )


def replied_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each catalog column's declared type with the type proposed in the latest response for its table."""
    return check_types_from_replies(
        *_load_catalog_and_responses(spark, data_dir), Lake.sandbox(spark).metadata
    )


def replied_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each catalog column with its role from the latest response for its table."""
    return label_columns_from_replies(
        *_load_catalog_and_responses(spark, data_dir), Lake.sandbox(spark).metadata
    )


def replied_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly detection result from the latest response for each catalog column."""
    return detect_anomalies_from_replies(
        *_load_catalog_and_responses(spark, data_dir), Lake.sandbox(spark).metadata
    )


def replied_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cleaning expression from each response, or report why there is none."""
    return parse_cleaning_proposals(FreightData(spark, data_dir).frame("model_replies"))


def replied_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user rule from each response, reducing its full query to the filter condition."""
    return parse_rule_proposals(FreightData(spark, data_dir).frame("model_replies"))


def _load_catalog_and_responses(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        table.frame
        for table in FreightData(spark, data_dir).tables(
            "catalog_columns", "model_replies"
        )
    ]
