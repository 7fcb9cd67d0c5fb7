"""Imputation, invalid value and outlier handling, and scaling for amounts, weights and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.cleaning.numbers import (
    MEAN,
    MEDIAN,
    fill_missing,
    round_non_negative,
    scaled_columns,
)
from assayer.cleaning.outliers import (
    compute_sigma_clip_ranges,
    with_iqr_outlier_flags,
    filter_within_ranges,
)
from assayer.freight.data import ORDERS, SCANS, FreightData
from assayer.learning.amounts import RegressionSpec, impute_amounts, score_anomalies
from assayer.sources.lake import Lake

TARIFF_SPEC = RegressionSpec(
    target="amount", numbers=("weight_kg", "distance_km"), category="service_level"
)


def filled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing order amounts with the median, weights with the mean and distances with 0."""
    orders = FreightData(spark, data_dir).table(ORDERS)
    fill_strategies = {"amount": MEDIAN, "weight_kg": MEAN, "distance_km": 0}
    return fill_missing(orders, fill_strategies).select(
        "order_id", *fill_strategies, "filled_count"
    )


def rounded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round amounts to whole units and weights to 0.1 kg, replacing negative values with null."""
    rounded_df = round_non_negative(
        FreightData(spark, data_dir).table(ORDERS), {"amount": 0, "weight_kg": 1}
    )
    return rounded_df.select(
        "order_id", col("amount").cast("decimal(12,0)"), "weight_kg", "replaced_count"
    )


def scaled_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return min-max scaled values and z-scores for each scan's weight and remaining distance."""
    scans = FreightData(spark, data_dir).table(SCANS)
    prefixes = {"weight_kg": "weight", "remaining_km": "remaining"}
    deduplicated_df = scans.frame.select("scan_id", *prefixes).distinct()
    return deduplicated_df.withColumns(scaled_columns(scans, prefixes)).drop(*prefixes)


def capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write scans to silver, excluding per-depot IQR weight outliers, and return every scan's capped weight."""
    scans = FreightData(spark, data_dir).frame(SCANS)
    flagged_df = with_iqr_outlier_flags(scans, ["depot_code"], col("weight_kg"))
    Lake.sandbox(spark).silver.overwrite(
        SCANS, flagged_df.filter("NOT is_outlier").select(*scans.columns)
    )
    return flagged_df.selectExpr(
        "scan_id", "depot_code", "is_outlier", "capped AS capped_weight_kg"
    ).distinct()


def stable_weight_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigma-clip weights per depot to expose masked outliers, write the inliers to silver and return the ranges."""
    scans = FreightData(spark, data_dir).frame(SCANS)
    weight = col("weight_kg")
    ranges = compute_sigma_clip_ranges(scans, ["depot_code"], weight)
    Lake.sandbox(spark).silver.overwrite(
        SCANS, filter_within_ranges(scans, ranges, ["depot_code"], weight)
    )
    return ranges


def imputed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid order amounts by regression on weight, distance and service level."""
    imputed_df = impute_amounts(FreightData(spark, data_dir).table(ORDERS), TARIFF_SPEC)
    return imputed_df.select(
        "order_id", "amount", "subset", "predicted_amount", "final_amount"
    )


def scored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order anomaly scores from amount, weight, distance and service level, flagging at most 3%."""
    scored_df = score_anomalies(FreightData(spark, data_dir).frame(ORDERS), TARIFF_SPEC)
    return scored_df.select("order_id", "amount", "anomaly_score", "is_anomaly")
