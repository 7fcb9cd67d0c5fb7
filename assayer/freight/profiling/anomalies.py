"""Anomaly detection and sampling for the bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date

from assayer.freight.data import ORDERS, SCANS, FreightData
from assayer.isolation import map_concurrently
from assayer.operators.frames import union_all
from assayer.operators.sampling import adaptive_sample, in_key_sample
from assayer.plans.metadata import detect_anomalies
from assayer.profiling.anomalies import (
    detect_daily_null_spikes,
    build_outlier_checks,
    find_rare_values,
    screen_missing_values,
)
from assayer.rules.rows import failing_rows
from assayer.sources.lake import Lake
from assayer.tables import list_columns


def anomaly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each column whether nulls, outliers or unusual values affect most of its rows."""
    lake = Lake.sandbox(spark)
    return detect_anomalies(
        FreightData(spark, data_dir).register_bronze(lake.bronze), lake.metadata
    )


def outlying_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated outlier scans with the bounds they violate."""
    columns = (
        FreightData(spark, data_dir)
        .table(SCANS)
        .columns("weight_kg", "temperature_c", "remaining_km")
    )
    return (
        failing_rows(build_outlier_checks(columns))
        .drop("table_name")
        .withColumnRenamed("row_key", "scan_id")
        .distinct()
    )


def unusual_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare values, often misspellings, in categorical columns without using an approved list."""
    return find_rare_values(
        list_columns(FreightData(spark, data_dir).bronze(), with_fields=True)
    )


def daily_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily nulls in the main order columns and flag spikes relative to the previous four weeks."""
    monitored_cols = (
        FreightData(spark, data_dir)
        .table(ORDERS)
        .columns("customer_id", "amount", "status", "weight_kg")
    )
    return detect_daily_null_spikes(monitored_cols, to_date("created_at"))


def sampled_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's missing-value rate from a small random sample."""
    return screen_missing_values(
        map_concurrently(spark, FreightData(spark, data_dir).bronze(), adaptive_sample)
    )


def random_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row keys of a 1% random sample of each table, capped at 10,000 rows."""
    return union_all(
        sample.table.frame.select(
            lit(sample.table.name).alias("table_name"),
            sample.table.row_key.value.alias("row_key"),
            lit(sample.fraction).alias("fraction"),
        )
        for sample in map_concurrently(
            spark, FreightData(spark, data_dir).bronze(), adaptive_sample
        )
    )


def sampled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 1% sample of orders with all their scans, and return row counts per order."""
    bronze = Lake.sandbox(spark).bronze
    orders, scans = map_concurrently(
        spark,
        FreightData(spark, data_dir).tables(ORDERS, SCANS),
        lambda table: bronze.overwrite(
            f"{table.name}_sample", table.frame.filter(in_key_sample(col("order_id")))
        ),
    )
    combined_df = orders.selectExpr("order_id", "true AS is_order").union(
        scans.selectExpr("order_id", "false")
    )
    return combined_df.groupBy("order_id").agg(
        expr("count_if(is_order) AS order_rows"),
        expr("count_if(NOT is_order) AS scan_rows"),
    )
