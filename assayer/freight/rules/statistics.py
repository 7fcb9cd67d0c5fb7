"""Rules that validate an aggregate statistic over a whole column or per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, trunc

from assayer.freight.data import CUSTOMERS, ORDERS, SCANS, FreightData
from assayer.functions.numbers import Bounds
from assayer.operators.cells import with_column_names
from assayer.rules.frequencies import check_unique_proportions, check_most_common_values
from assayer.rules.lists import ApprovedValues, find_unapproved_values
from assayer.rules.statistics import (
    check_approximate_percentiles,
    check_group_statistics,
    check_percentiles,
)


def unapproved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each value that is not in its column's approved list, with the rows it affects."""
    data = FreightData(spark, data_dir)
    return find_unapproved_values(data.bronze(), data.approved())


def commonest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each column's most frequent value, including any ties, is in the expected set."""
    data = FreightData(spark, data_dir)
    expected_modes = {
        (CUSTOMERS, "country_code"): ["DE", "FR"],
        (ORDERS, "service_level"): ["ECONOMY", "EXPRESS"],
        (ORDERS, "email"): [""],
        (SCANS, "depot_code"): ["D01", "D02"],
        (SCANS, "status"): ["IN_HUB", "IN_TRANSIT"],
    }
    columns = [data.column(*column_key) for column_key in expected_modes]
    return with_column_names(
        check_most_common_values(columns, ApprovedValues.of(spark, expected_modes)),
        columns,
    )


def distinct_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each column's ratio of distinct values to row count is within the expected bounds."""
    customers, orders, scans = FreightData(spark, data_dir).bronze()
    return check_unique_proportions(
        {
            customers.column("email"): Bounds(0.9, 1),
            customers.column("fax"): Bounds(0.5, 1),
            orders.column("order_ref"): Bounds(0.99, 1),
            scans.column("scan_id"): Bounds(0.98, 1),
            scans.column("order_id"): Bounds(0.1, 0.5),
            scans.column("depot_code"): Bounds(0, 0.05),
        }
    )


def daily_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the minimum and maximum temperatures in each depot's daily batch are within bounds."""
    results_df = check_group_statistics(
        FreightData(spark, data_dir).column(SCANS, "temperature_c"),
        ["depot_code", to_date("received_at").alias("batch_date")],
        {"min": Bounds(-30, 5), "max": Bounds(10, 60)},
    )
    return results_df.drop("value_count")


def monthly_mean_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the mean parcel weight per depot and month is within bounds, to detect scale calibration drift."""
    results_df = check_group_statistics(
        FreightData(spark, data_dir).column(SCANS, "weight_kg"),
        ["depot_code", trunc("received_at", "month").alias("batch_month")],
        {"mean": Bounds(12, 20)},
    )
    return results_df.drop("statistic")


def customer_charge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that total charges per customer and currency, exact to the cent, are within bounds."""
    amount = FreightData(spark, data_dir).column(ORDERS, "amount")
    return check_group_statistics(
        amount, ["customer_id", "currency"], {"sum": Bounds(0, 10_000)}
    ).drop("statistic")


def temperature_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the temperature standard deviation per depot and scanner model, to detect stuck sensors."""
    results_df = check_group_statistics(
        FreightData(spark, data_dir).column(SCANS, "temperature_c"),
        ["depot_code", col("device.model").alias("device_model")],
        {"stdev": Bounds(1, 20)},
    )
    return results_df.drop("statistic")


def column_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that five exact percentiles of the amount and weight columns are within bounds."""
    orders, scans = FreightData(spark, data_dir).tables(ORDERS, SCANS)
    return check_percentiles(
        [*orders.columns("amount", "weight_kg"), scans.column("weight_kg")],
        {
            1: Bounds(0, 10),
            25: Bounds(5, 30),
            50: Bounds(10, 50),
            75: Bounds(15, 50),
            99: Bounds(50, 120),
        },
    )


def customer_weight_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each customer's approximate p50, p90 and p99 parcel weights (0.2% rank error) are within bounds."""
    weight = FreightData(spark, data_dir).column(SCANS, "weight_kg")
    return check_approximate_percentiles(
        weight, ["customer_id"], [50, 90, 99], Bounds(0.01, 150), rank_error=0.002
    )
