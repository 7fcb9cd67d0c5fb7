"""Column profiling, type inference and role classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.freight.data import BRONZE_TABLES, FreightData
from assayer.learning.columns import learn_types
from assayer.operators.cells import COLUMN_NO, with_column_names
from assayer.plans.metadata import (
    check_types,
    label_columns,
    label_columns_from_steward_labels,
)
from assayer.profiling.columns import (
    compute_approximate_profile,
    compute_exact_profile,
    sample_values,
)
from assayer.profiling.types import suggest_narrower_types
from assayer.sources.lake import Lake
from assayer.tables import list_columns


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact value, null and distinct counts and min/max for every bronze column and nested field."""
    return compute_exact_profile(
        list_columns(FreightData(spark, data_dir).bronze(), with_fields=True)
    )


def estimated_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost profile for routine use: distinct counts are estimated to within 5%, other counts exact."""
    tables = FreightData(spark, data_dir).tables(*BRONZE_TABLES, "lineitem")
    return compute_approximate_profile(
        [column for column in list_columns(tables) if not column.is_nested]
    )


def example_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three distinct sample values per column to help with choosing cleaning rules."""
    columns = [
        column
        for column in list_columns(FreightData(spark, data_dir).bronze())
        if not column.is_nested
    ]
    exploded_df = sample_values(columns).selectExpr(
        COLUMN_NO, "posexplode(sample_values) AS (place, sample_value)"
    )
    return with_column_names(
        exploded_df.selectExpr(COLUMN_NO, "place + 1 AS sample_no", "sample_value"),
        columns,
    )


def inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's declared type with the type inferred from its values."""
    lake = Lake.sandbox(spark)
    return check_types(
        FreightData(spark, data_dir).register_bronze(lake.bronze), lake.metadata
    )


def narrower_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether bigint, double and timestamp columns can be losslessly downcast to int, bigint or date."""
    return suggest_narrower_types(
        list_columns(
            FreightData(spark, data_dir).tables(*BRONZE_TABLES, "orders", "lineitem")
        )
    )


def profiled_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one role per bronze column from its name, type and values."""
    lake = Lake.sandbox(spark)
    return label_columns(
        FreightData(spark, data_dir).register_bronze(lake.bronze), lake.metadata
    )


def learned_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one role per catalog column using a model trained on data steward labels."""
    catalog = FreightData(spark, data_dir).frame("catalog_columns")
    labels = label_columns_from_steward_labels(catalog, Lake.sandbox(spark).metadata)
    return labels.select("column_id", "subset", "label", "confidence")


def learned_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each catalog column's type using only names and declared types as features."""
    return learn_types(
        FreightData(spark, data_dir).frame("catalog_columns")
    ).selectExpr(
        "column_id",
        "subset",
        "data_type AS actual_data_type",
        "inferred_data_type",
        "is_matched",
    )
