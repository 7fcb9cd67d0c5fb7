"""Normalisation of names, contact details, codes, keys, flags and dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from assayer.cleaning.categories import standardise_categories
from assayer.cleaning.spellings import cluster_spellings
from assayer.cleaning.values import (
    normalise_flags,
    normalise_keys,
    normalise_texts,
    with_filled_dates,
)
from assayer.freight import limits
from assayer.freight.data import CUSTOMERS, ORDERS, FreightData
from assayer.functions.text import repair_state, tidy_email, tidy_phone
from assayer.isolation import map_concurrently
from assayer.operators.frames import union_all

ORDER_DATE_FORMATS = (
    "yyyy-MM-dd",
    "dd/MM/yyyy",
    "dd.MM.yyyy",
    "yyyyMMdd",
    "yyyy-MM-dd HH:mm:ss",
)
UNKNOWN_DATE = date(1970, 1, 1)


def cleaned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase company names and remarks, strip unwanted symbols and normalise whitespace."""
    customers, orders = FreightData(spark, data_dir).tables(CUSTOMERS, ORDERS)
    return normalise_texts([customers.column("company_name"), orders.column("remarks")])


def cleaned_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise customer email addresses and phone numbers, replacing unrecoverable values with null."""
    customers = FreightData(spark, data_dir).frame(CUSTOMERS)
    cleaned_df = customers.withColumns(
        {"address": tidy_email(customers.email), "number": tidy_phone(customers.phone)}
    )
    return cleaned_df.select(
        "customer_id",
        cleaned_df.address.alias("email"),
        repair_state(cleaned_df.email, cleaned_df.address).alias("email_state"),
        cleaned_df.number.alias("phone"),
        repair_state(cleaned_df.phone, cleaned_df.number).alias("phone_state"),
    )


def cleaned_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the newsletter and insurance flags to true, false or null."""
    customers, orders = FreightData(spark, data_dir).tables(CUSTOMERS, ORDERS)
    return normalise_flags(
        [customers.column("newsletter"), orders.column("is_insured")]
    )


def cleaned_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order dates using the five known formats, falling back to the creation timestamp."""
    order_date, created_at = (
        FreightData(spark, data_dir).table(ORDERS).columns("order_date", "created_at")
    )
    parsed_df = with_filled_dates(
        order_date, ORDER_DATE_FORMATS, created_at, UNKNOWN_DATE
    )
    return parsed_df.select("order_id", "order_date", "date_source")


def cleaned_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map order statuses and country codes to approved values, ignoring case and resolving aliases."""
    data = FreightData(spark, data_dir)
    standardised_df = standardise_categories(
        data.table(ORDERS).columns("status", "country_code"), data.approved()
    )
    return standardised_df.selectExpr(
        "order_id",
        "status",
        "status_state",
        "country_code",
        "country_code_state AS country_state",
    )


def cleaned_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise account and order keys, and report each key's validity and the number of IDs that share it."""
    customers, orders = FreightData(spark, data_dir).tables(CUSTOMERS, ORDERS)
    patterns = {
        customers.column("account_ref"): limits.ACCOUNT_REF_PATTERN,
        orders.column("order_ref"): limits.ORDER_REF_PATTERN,
    }
    return union_all(
        map_concurrently(
            spark, patterns, lambda column: normalise_keys(column, patterns[column])
        )
    )


def town_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar customer city names and map each to the most frequent spelling in its cluster."""
    return cluster_spellings(FreightData(spark, data_dir).column(CUSTOMERS, "city"))
