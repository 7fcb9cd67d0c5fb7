"""Streaming jobs for scans and orders. Each ``start_`` function takes any stream and can resume from a checkpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from assayer.freight import limits
from assayer.freight.data import ORDERS, SCANS, FreightData
from assayer.functions.numbers import non_negative
from assayer.functions.text import tidy_code
from assayer.rules import rows
from assayer.rules.lists import ApprovedValues
from assayer.session import new_scratch_path
from assayer.sources.lake import Lake, Schema
from assayer.sources.merges import range_shard
from assayer.streaming.checks import (
    has_conflict,
    log_violations,
    track_daily_quality,
    track_duplicate_keys,
)
from assayer.streaming.feeds import Schedule, StreamJob
from assayer.streaming.tables import upsert_latest
from assayer.tables import Table

# IDs increase over time, so a micro-batch of recent rows touches only the last few shards.
IDS_PER_SHARD = 5_000_000


def start_scan_rules(
    scans: DataFrame, approved: ApprovedValues, results: Schema, schedule: Schedule
) -> StreamJob:
    """Log scans with a null order ID, an out-of-range weight, or an unapproved status or depot."""
    table = Table(SCANS, scans)
    checks = {
        "order_missing": rows.not_null(table.column("order_id")),
        "weight_range": rows.between(table.column("weight_kg"), limits.PARCEL_WEIGHT),
        "status_unapproved": approved.check(table.column("status")),
        "depot_unapproved": approved.check(table.column("depot_code")),
    }
    return log_violations(
        checks, ["received_at"], _shard("scan_id"), results, "scan_violations", schedule
    )


def start_depot_quality(
    scans: DataFrame, results: Schema, schedule: Schedule
) -> StreamJob:
    """Track daily violation counts per depot; a day fails if more than 10% of its weights are null."""
    checks = {
        "null_weights": col("weight_kg").isNull(),
        "bad_temperatures": limits.TEMPERATURE.outside(col("temperature_c")),
        "late_rows": expr("received_at > scanned_at + INTERVAL 1 HOUR"),
    }
    pass_condition = expr("null_weights * 10 <= row_count")
    return track_daily_quality(
        scans,
        "scanned_at",
        ["depot_code"],
        checks,
        pass_condition,
        results,
        "depot_quality",
        schedule,
    )


def start_order_watch(
    orders: DataFrame, results: Schema, schedule: Schedule
) -> StreamJob:
    """Track duplicate order IDs and flag those with conflicting amounts."""
    agg_exprs = [
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        has_conflict("amount").alias("amounts_conflict"),
    ]
    return track_duplicate_keys(
        orders,
        "order_id",
        agg_exprs,
        _shard("order_id"),
        results,
        "repeated_orders",
        schedule,
    )


def start_silver_orders(
    orders: DataFrame, silver: Schema, schedule: Schedule
) -> StreamJob:
    """Upsert the latest version of each order into silver, normalising statuses and nulling negative amounts."""
    cleaned_df = orders.select(
        "order_id",
        "customer_id",
        tidy_code(col("status")).alias("status"),
        non_negative(col("amount")).alias("amount"),
        "updated_at",
    )
    sort_cols = ["updated_at", "amount", "status", "customer_id"]
    return upsert_latest(
        cleaned_df,
        silver,
        ORDERS,
        ["order_id"],
        sort_cols,
        _shard("order_id"),
        schedule,
    )


def streamed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`start_scan_rules` on all available scans and return the violation log."""
    data = FreightData(spark, data_dir)
    lake = Lake.sandbox(spark)
    return start_scan_rules(
        data.stream(SCANS),
        data.approved(),
        lake.validation,
        _create_fresh_schedule(spark),
    ).finish()


def streamed_depot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`start_depot_quality` on all available scans and return the output table."""
    scans = FreightData(spark, data_dir).stream(SCANS)
    return start_depot_quality(
        scans, Lake.sandbox(spark).validation, _create_fresh_schedule(spark)
    ).finish()


def streamed_repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`start_order_watch` on all available orders and return the output table."""
    orders = FreightData(spark, data_dir).stream(ORDERS)
    return start_order_watch(
        orders, Lake.sandbox(spark).validation, _create_fresh_schedule(spark)
    ).finish()


def streamed_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`start_silver_orders` on all available orders and return the output table."""
    orders = FreightData(spark, data_dir).stream(ORDERS)
    return start_silver_orders(
        orders, Lake.sandbox(spark).silver, _create_fresh_schedule(spark)
    ).finish()


def _shard(id_column: str) -> Column:
    return range_shard(col(id_column), IDS_PER_SHARD)


def _create_fresh_schedule(spark: SparkSession) -> Schedule:
    return Schedule(new_scratch_path(spark, "stream"))
