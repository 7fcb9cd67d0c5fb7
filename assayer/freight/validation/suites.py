"""Run standard and configured validation rules on the bronze tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.freight import limits
from assayer.freight.data import CUSTOMERS, ORDERS, SCANS, FreightData
from assayer.plans.metadata import publish_rule_catalog
from assayer.plans.validate import (
    quarantine_rows,
    write_findings,
    validate_specs,
    validate_tables,
)
from assayer.rules import rows
from assayer.rules.catalog import AGGREGATE_RULES, ROW_RULES, Rule, with_spec_counts
from assayer.rules.contracts import check_contract
from assayer.rules.lists import (
    ApprovedValues,
    build_foreign_key_check,
    sample_failures,
    find_unapproved_values,
)
from assayer.rules.specs import read_specs
from assayer.rules.suite import run_suite
from assayer.sources.lake import Lake


def standard_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four standard rules on every column and store the results in the passed, failed and errors tables."""
    data = FreightData(spark, data_dir)
    lake = Lake.sandbox(spark)
    bronze = data.register_bronze(lake.bronze)
    return validate_tables(
        bronze,
        lake.validation,
        contract=data.frame("schema_contract"),
        approved=data.approved(),
    )


def configured_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured specs, which cover the whole rule catalog, and store the results under one execution ID."""
    data = FreightData(spark, data_dir)
    lake = Lake.sandbox(spark)
    bronze = data.register_bronze(lake.bronze)
    return validate_specs(
        bronze, lake.validation, read_specs(data.frame("rule_specs")), data.approved()
    )


def row_rule_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checked and failed value counts for each configured null, range, length, list or pattern rule."""
    findings_df = _run_configured_rules(spark, data_dir, ROW_RULES)
    return findings_df.select(
        "spec_id", "status", "failure_type", "checked_count", "failure_count"
    )


def aggregate_rule_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured aggregate rule's observed statistic and whether it is within bounds."""
    return _run_configured_rules(spark, data_dir, AGGREGATE_RULES).select(
        "spec_id", "observed", "status", "failure_type"
    )


def list_failure_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total failure count and up to ten failing rows for each approved-values check."""
    data = FreightData(spark, data_dir)
    return sample_failures(data.bronze(), data.approved())


def quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orders that fail validation for the silver layer, listing all failed rules for each."""
    data = FreightData(spark, data_dir)
    lake = Lake.sandbox(spark)
    customers, orders = data.tables(CUSTOMERS, ORDERS)
    checks = {
        "amount_missing": rows.not_null(orders.column("amount")),
        "amount_range": rows.between(orders.column("amount"), limits.AMOUNT),
        "customer_unknown": build_foreign_key_check(
            orders.column("customer_id"), customers.column("customer_id")
        ),
        "date_invalid": rows.is_date(orders.column("order_date")),
        "status_unapproved": data.approved().check(orders.column("status")),
    }
    quarantined_df = quarantine_rows(
        checks, accepted=lake.silver, quarantine=lake.validation
    )
    return quarantined_df.select(
        "order_id", "updated_at", "failed_rules", "failure_count"
    )


def codes_unseen_in_first_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes absent from the first-quarter baseline, with the rows they affect. No reference list is needed."""
    orders, scans = FreightData(spark, data_dir).tables(ORDERS, SCANS)
    baseline_orders = replace(
        orders,
        frame=orders.frame.filter(col("created_at") < limits.SECOND_QUARTER_START),
    )
    baseline_scans = replace(
        scans,
        frame=scans.frame.filter(col("received_at") < limits.SECOND_QUARTER_START),
    )
    baseline_columns = [
        *baseline_orders.columns("currency", "status", "service_level", "country_code"),
        *baseline_scans.columns("depot_code", "status"),
    ]
    return find_unapproved_values(
        [orders, scans], ApprovedValues.seen_in(baseline_columns)
    )


def schema_contract_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the tables have the columns and types required by their schema contract."""
    data = FreightData(spark, data_dir)
    return check_contract(data.bronze(), data.frame("schema_contract"))


def rule_catalog_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog of 24 rules and return it with the number of specs that use each rule."""
    catalog_df = publish_rule_catalog(Lake.sandbox(spark).metadata)
    return with_spec_counts(
        catalog_df, FreightData(spark, data_dir).frame("rule_specs")
    )


def _run_configured_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule]
) -> DataFrame:
    data = FreightData(spark, data_dir)
    result = run_suite(
        spark,
        data.bronze(),
        read_specs(data.frame("rule_specs"), rules),
        data.approved(),
    )
    return write_findings(result, Lake.sandbox(spark).validation)
