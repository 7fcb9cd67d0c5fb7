"""Rules that compare a column's distribution with an expected distribution or a baseline period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from assayer.freight.data import ORDERS, SCANS, FreightData
from assayer.freight.limits import SECOND_HALF_START, SECOND_QUARTER_START
from assayer.rules.divergence import check_drift, check_expected_distribution
from assayer.rules.two_samples import bootstrapped_ks_test, ks_test

WEIGHT_BIN_EDGES = (2, 5, 10, 20, 50, 100)


def divergence_from_planned_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each code column against its expected distribution using Kullback-Leibler divergence."""
    data = FreightData(spark, data_dir)
    return check_expected_distribution(data.bronze(), data.approved(), limit=0.05)


def monthly_weight_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in each depot's binned weight distribution against the first-quarter baseline."""
    return check_drift(
        FreightData(spark, data_dir).frame(SCANS).filter("depot_code IS NOT NULL"),
        col("weight_kg"),
        WEIGHT_BIN_EDGES,
        is_baseline=col("received_at") < SECOND_QUARTER_START,
        groups=["depot_code", trunc("received_at", "month").alias("batch_month")],
        limit=0.02,
    )


def reading_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scan reading distributions between the two halves of the year with a Kolmogorov-Smirnov test."""
    reading_columns = (
        FreightData(spark, data_dir)
        .table(SCANS)
        .columns("weight_kg", "temperature_c", "remaining_km")
    )
    return ks_test(reading_columns, is_baseline=col("received_at") < SECOND_HALF_START)


def distance_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order distance distributions between the two halves of the year, per service level.

    Distances are whole kilometres and often tie, so the p-value is bootstrapped.
    """
    samples_df = (
        FreightData(spark, data_dir)
        .frame(ORDERS)
        .select(
            "service_level",
            col("distance_km").alias("value"),
            (col("created_at") < SECOND_HALF_START).alias("is_baseline"),
        )
    )
    return bootstrapped_ks_test(samples_df.dropna(), ["service_level"])
