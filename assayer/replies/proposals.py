"""Parse cleaning expressions and user rules from model replies. Each reply produces a row, even if unusable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, lower, regexp_replace, when

from assayer.cleaning.steps import NO_PROPOSAL, SKIPPED
from assayer.functions.json_text import (
    json_field,
    json_text_field,
    parse_strict_json_object,
    strip_code_fence,
)
from assayer.functions.text import strip_whitespace
from assayer.operators.cells import LABEL_COLUMNS
from assayer.operators.frames import any_of
from assayer.operators.ordering import get_latest_rows
from assayer.session import pin
from assayer.tables import Table
from assayer.user_rules.guard import ACCEPTED, MODEL_OUTPUT_POLICY, validate_rules

PROPOSED = "Proposed"

RULE_FIELDS = ("rule", "rule_display_name", "rule_description", "rule_expression")
# The prefix before the condition when a reply contains a full query.
QUERY_PREFIX_PATTERN = r"\ASELECT \* FROM (?:table|<table>) WHERE "


def parse_cleaning_proposals(replies: DataFrame) -> DataFrame:
    """Return one row per cleaning reply, with its expression and description if Proposed, or the reason if Skipped.

    A reply must be a single strict JSON object, optionally wrapped in a code fence.
    """
    extracted_df = replies.filter("task = 'cleaning'").withColumn(
        "text", strip_code_fence(col("reply"))
    )
    document = col("document")
    expression = col("expression")
    parsed_df = extracted_df.withColumn(
        "document", parse_strict_json_object(col("text"))
    )
    is_proposed = col("status") == PROPOSED
    reason = coalesce(json_field(document, "reason_if_skipped"), lit(NO_PROPOSAL))
    return (
        parsed_df.withColumn(
            "expression", json_text_field(document, "cleaning_expression")
        )
        .withColumn(
            "status",
            when(lower(strip_whitespace(expression)) != "none", PROPOSED).otherwise(
                SKIPPED
            ),
        )
        .select(
            "reply_id",
            "table_name",
            "column_name",
            "status",
            when(is_proposed, expression).alias("cleaning_expression"),
            when(is_proposed, json_field(document, "description")).alias("description"),
            when(~is_proposed, reason).alias("reason_if_skipped"),
        )
    )


def get_latest_cleaning_proposals(replies: DataFrame) -> DataFrame:
    """Return each column's latest cleaning reply as a proposal in call form, with no fallback to older replies."""
    latest_df = get_latest_rows(
        replies.filter("task = 'cleaning'"), LABEL_COLUMNS, ["received_at", "reply_id"]
    )
    return parse_cleaning_proposals(latest_df).withColumns(
        {"proposal_id": col("reply_id"), "in_call_form": lit(True)}
    )


def parse_rule_proposals(replies: DataFrame) -> DataFrame:
    """Return one row per rule reply, with an ``accepted`` flag and, if accepted, the rule and its bare ``where_clause``.

    A reply must consist solely of one strict JSON object with text in all four fields.
    """
    parsed_df = replies.filter("task = 'rule'").select(
        "reply_id", parse_strict_json_object(col("reply")).alias("document")
    )
    fields_df = parsed_df.withColumns(
        {name: json_text_field(col("document"), name) for name in RULE_FIELDS}
    )
    is_accepted = ~any_of(col(name).isNull() for name in RULE_FIELDS)
    return fields_df.select(
        "reply_id",
        is_accepted.alias("accepted"),
        *[when(is_accepted, col(name)).alias(name) for name in RULE_FIELDS[:-1]],
        when(
            is_accepted, regexp_replace("rule_expression", QUERY_PREFIX_PATTERN, "")
        ).alias("where_clause"),
    )


def validate_rule_replies(replies: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Validate each rule reply, using its reply ID as the ``rule_id`` and its WHERE clause as the ``condition``.

    Both the condition and the ``rule`` must pass validation, and the required columns come from the rule.
    Replies that cannot be parsed get the verdict unusable_reply.
    """
    proposals_df = pin(
        parse_rule_proposals(replies).withColumnRenamed("reply_id", "rule_id")
    )
    conditions_df = validate_rules(
        proposals_df.selectExpr("rule_id", "where_clause AS rule"),
        tables,
        MODEL_OUTPUT_POLICY,
    )
    validated_df = validate_rules(proposals_df, tables).join(
        conditions_df.selectExpr("rule_id", "verdict AS second"), "rule_id"
    )
    verdict = expr(
        f"IF(accepted, IF(verdict = '{ACCEPTED}', second, verdict), 'unusable_reply')"
    )
    eligible_tables = when(verdict == ACCEPTED, col("eligible_tables"))
    return validated_df.withColumns(
        {
            "verdict": verdict,
            "eligible_tables": eligible_tables,
            "condition": col("where_clause"),
        }
    )
