"""Row-level rules. Each failing row is identified by ``row_key``, the first column of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.freight import limits
from assayer.freight.data import CUSTOMERS, ORDERS, SCANS, FreightData
from assayer.functions.numbers import Bounds
from assayer.functions.parsing import anchor_pattern
from assayer.functions.text import EMAIL_PATTERN
from assayer.isolation import map_concurrently
from assayer.operators.frames import union_all
from assayer.rules import rows
from assayer.rules.frequencies import find_duplicate_rows
from assayer.rules.lists import build_foreign_key_check
from assayer.rules.sequences import find_order_violations


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a null in a required column. Blank strings and placeholders do not count as null."""
    customers, orders, scans = FreightData(spark, data_dir).bronze()
    required_columns = [
        *customers.columns("email", "created_at"),
        *orders.columns("customer_id", "order_date", "amount"),
        *scans.columns("order_id", "depot_code", "scanned_at", "device.model"),
    ]
    return rows.failing_rows(map(rows.not_null, required_columns))


def values_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric values that are NaN or outside their allowed range."""
    orders, scans = FreightData(spark, data_dir).tables(ORDERS, SCANS)
    ranges = {
        orders.column("amount"): limits.AMOUNT,
        scans.column("weight_kg"): limits.PARCEL_WEIGHT,
        scans.column("temperature_c"): limits.TEMPERATURE,
        scans.column("remaining_km"): Bounds(low=0),
        scans.column("device.battery_pct"): Bounds(0, 100),
    }
    return rows.failing_rows(
        rows.between(column, bounds) for column, bounds in ranges.items()
    )


def texts_of_wrong_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings whose length in code points is outside their column's bounds."""
    customers, orders, scans = FreightData(spark, data_dir).bronze()
    length_bounds = {
        customers.column("company_name"): Bounds(3, 80),
        orders.column("country_code"): Bounds(2, 2),
        orders.column("remarks"): Bounds(1, 500),
        scans.column("note"): Bounds(1, 500),
    }
    return rows.failing_rows(
        rows.length_between(column, bounds) for column, bounds in length_bounds.items()
    )


def pattern_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys, email addresses and depot codes whose raw values do not match the expected pattern."""
    customers, orders, scans = FreightData(spark, data_dir).bronze()
    patterns = {
        customers.column("account_ref"): limits.ACCOUNT_REF_PATTERN,
        orders.column("order_ref"): limits.ORDER_REF_PATTERN,
        orders.column("email"): EMAIL_PATTERN,
        scans.column("depot_code"): limits.DEPOT_CODE_PATTERN,
    }
    return rows.failing_rows(
        rows.matches_regex(column, anchor_pattern(pattern))
        for column, pattern in patterns.items()
    )


def contacts_in_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find free text containing an email address or phone number, with the first match and the match count."""
    orders, scans, documents = FreightData(spark, data_dir).tables(
        ORDERS, SCANS, "documents"
    )
    text_columns = [
        orders.column("remarks"),
        scans.column("note"),
        documents.column("text"),
    ]
    pii_patterns = (rows.EMAIL_IN_TEXT, rows.PHONE_IN_TEXT)
    return rows.failing_rows(
        rows.does_not_contain(column, pattern)
        for column in text_columns
        for pattern in pii_patterns
    )


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order and promised dates that are not valid calendar dates in yyyy-MM-dd format."""
    orders = FreightData(spark, data_dir).table(ORDERS)
    failures_df = rows.failing_rows(
        map(rows.is_date, orders.columns("order_date", "promised_date"))
    )
    return failures_df.selectExpr(
        "row_key AS order_id", "column_name", "failed_value", "problem"
    )


def values_of_wrong_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that cannot be parsed as their column's expected type."""
    customers, orders = FreightData(spark, data_dir).tables(CUSTOMERS, ORDERS)
    expected_types = {
        customers.column("credit_limit"): "double",
        customers.column("last_seen"): "timestamp",
        orders.column("parcel_count"): "int",
        orders.column("is_insured"): "boolean",
    }
    failures_df = rows.failing_rows(
        rows.is_parseable_as(column, type_name)
        for column, type_name in expected_types.items()
    )
    return failures_df.select(
        "table_name", "column_name", "expected_type", "row_key", "failed_value"
    )


def extreme_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scan readings three or more standard deviations from the column mean, deduplicating repeated scans."""
    reading_columns = (
        FreightData(spark, data_dir)
        .table(SCANS)
        .columns("weight_kg", "temperature_c", "remaining_km")
    )
    failures_df = rows.failing_rows(
        rows.build_z_score_checks([(column, 3) for column in reading_columns])
    )
    return failures_df.selectExpr(
        "column_name", "row_key AS scan_id", "failed_value", "z_score"
    ).distinct()


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all rows with a duplicate value in a column that should be unique."""
    customers, orders, scans = FreightData(spark, data_dir).bronze()
    unique_keys = [
        *customers.columns("customer_id", "email"),
        orders.column("order_ref"),
        scans.column("scan_id"),
    ]
    return find_duplicate_rows(unique_keys)


def unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and scans whose customer or order foreign key has no match in the referenced table."""
    customers, orders, scans = FreightData(spark, data_dir).bronze()
    foreign_keys = {
        orders.column("customer_id"): customers.column("customer_id"),
        scans.column("customer_id"): customers.column("customer_id"),
        scans.column("order_id"): orders.column("order_id"),
    }
    return rows.failing_rows(
        map_concurrently(
            spark,
            foreign_keys,
            lambda column: build_foreign_key_check(column, foreign_keys[column]),
        )
    )


def times_stepping_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose timestamp is earlier than the previous row's when the whole table is ordered by ID."""
    orders, scans = FreightData(spark, data_dir).tables(ORDERS, SCANS)
    timestamp_columns = (orders.column("created_at"), scans.column("scanned_at"))
    return union_all(
        map_concurrently(
            spark,
            timestamp_columns,
            lambda column: find_order_violations(column, along=[column.table.row_key]),
        )
    )


def distances_rising(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans where an order's remaining distance has increased since its previous scan."""
    scans = FreightData(spark, data_dir).table(SCANS)
    order_by = scans.columns("scanned_at", "scan_id")
    partition_by = scans.columns("order_id")
    return find_order_violations(
        scans.column("remaining_km"), order_by, partition_by, decreasing=True
    ).selectExpr(
        "row_key AS scan_id",
        "order_id",
        "failed_value AS remaining_km",
        "previous_key AS previous_scan_id",
        "previous_value AS previous_km",
    )
