"""User-defined rules that flag invalid rows: natural-language translation, validation and logging to gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr, xxhash64

from assayer.freight.data import FreightData
from assayer.operators.frames import union_all
from assayer.plans.gold import log_rule_replies, log_user_rules
from assayer.session import pin
from assayer.sources.lake import Lake
from assayer.user_rules.conditions import apply_user_rules
from assayer.user_rules.guard import validate_rules
from assayer.user_rules.plain_text import translate_sentences

_DESCRIPTION = "coalesce(rule_description, rule_display_name)"


def vetted_user_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each submitted condition is allowed to run, and list its required columns and eligible tables."""
    data = FreightData(spark, data_dir)
    list_columns = [
        array_join(name, ",").alias(name)
        for name in ("required_columns", "eligible_tables")
    ]
    return validate_rules(data.frame("user_rules"), data.bronze()).select(
        "rule_id", "verdict", *list_columns
    )


def user_rule_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run user rules on every silver table with the required columns and append the results to the gold log."""
    data = FreightData(spark, data_dir)
    lake = Lake.sandbox(spark)
    return log_user_rules(
        data.register_bronze(lake.silver), lake.gold, data.frame("user_rules")
    )


def replied_rule_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rules from LLM responses on the silver tables and append the results to the gold log."""
    data = FreightData(spark, data_dir)
    lake = Lake.sandbox(spark)
    return log_rule_replies(
        data.register_bronze(lake.silver), lake.gold, data.frame("bronze_replies")
    )


def user_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each rule and report how many rows it would log per table, or why it would log none."""
    data = FreightData(spark, data_dir)
    return apply_user_rules(data.frame("user_rules"), data.bronze()).coverage()


def rules_in_plain_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate natural-language requests and rule descriptions into conditions, then dry-run them on the tables.

    ``source`` is the table that a sentence and its ID come from. ``checked_tables`` lists the tables the rule applies
    to, and ``failing_rows`` is the total number of rows it would flag in them.
    """
    data = FreightData(spark, data_dir)
    source_columns = {
        "rule_requests": ("request_id", "sentence"),
        "user_rules": ("rule_id", _DESCRIPTION),
    }
    sentences_df = union_all(
        data.frame(table_name).selectExpr(
            f"'{table_name}' AS source",
            f"{id_column} AS source_id",
            f"{text_expr} AS sentence",
        )
        for table_name, (id_column, text_expr) in source_columns.items()
    ).withColumn("rule_id", xxhash64("source", "source_id"))
    rules_df = pin(translate_sentences(sentences_df, data.bronze()))
    grouped_coverage = (
        apply_user_rules(rules_df, data.bronze())
        .coverage()
        .filter("failing_rows IS NOT NULL")
        .groupBy("rule_id")
    )
    coverage_df = grouped_coverage.agg(
        expr(
            "listagg(table_name, ',') WITHIN GROUP (ORDER BY table_name) AS checked_tables"
        ),
        F.sum("failing_rows").alias("failing_rows"),
    )
    results_df = (
        sentences_df.drop("sentence")
        .join(rules_df, "rule_id")
        .join(coverage_df, "rule_id", "left")
    )
    return results_df.drop("rule_id").withColumnRenamed("source_id", "rule_id")
