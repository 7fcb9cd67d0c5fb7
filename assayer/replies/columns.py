"""Parse the types, roles and anomalies of catalog columns from the latest model replies.

The catalog has one row per column, with ``table_name``, ``column_name`` and ``data_type``. Each task uses only
the latest reply per table or column, even if it is unusable and an older reply is valid.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    min_by,
    regexp_extract,
    split_part,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from assayer.functions.json_text import json_elements, json_field, parse_strict_json
from assayer.functions.parsing import parse_double
from assayer.functions.text import blank_to_null, strip_whitespace
from assayer.functions.verdicts import NO_ANOMALY
from assayer.operators.cells import LABEL_COLUMNS
from assayer.operators.frames import with_computed_once
from assayer.operators.lookups import lookup_join
from assayer.operators.ordering import get_latest_rows
from assayer.profiling.roles import ROLES
from assayer.runs import Run
from assayer.session import pin

# Match the JSON array of objects in a schema reply, either bare or as the entire content of a code fence.
ARRAY_OF_OBJECTS = r"(?s)(\[\s*\{.*?\}\s*\])"
FENCED_ARRAY_OF_OBJECTS = rf"```(?:json)?\s*{ARRAY_OF_OBJECTS}\s*```"

_FIRST_BRACKETS = r"\A[^\[]*+(\[[^\]]*+\])"
_OUTERMOST_BRACES = r"(?s)\A[^{]*+(\{.*\})"


class LabellingResult(NamedTuple):
    """The labelled columns, and the unlabelled tables with a ``reason`` for each."""

    labels: DataFrame
    unlabelled_tables: DataFrame


def parse_proposed_types(catalog: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the declared and proposed type of every column in the tables that have a usable reply."""
    proposal_json = coalesce(
        _extract("reply", FENCED_ARRAY_OF_OBJECTS), _extract("reply", ARRAY_OF_OBJECTS)
    )
    proposals_df = _parse_table_proposals(
        replies, "schema", proposal_json, "inferred_data_type"
    )
    answers_df = _join_first_entries(catalog, _explode_entries(proposals_df))
    usable_tables_df = proposals_df.filter("entries IS NOT NULL").select("table_name")
    return lookup_join(
        answers_df, usable_tables_df, ["table_name"], "left_semi"
    ).selectExpr(
        *LABEL_COLUMNS,
        "data_type AS actual_data_type",
        "lower(answer) AS inferred_data_type",
        "(lower(answer) = lower(data_type)) IS TRUE AS is_matched",
    )


def parse_proposed_labels(catalog: DataFrame, replies: DataFrame) -> LabellingResult:
    """Return each column's first proposed ``label`` that is one of the five roles, plus the unlabelled tables."""
    reply = col("reply")
    reply_body = (
        when(
            reply.contains("```json"),
            substring_index(substring_index(reply, "```json", -1), "```", 1),
        )
        .when(reply.contains("```"), split_part(reply, lit("```"), lit(2)))
        .otherwise(reply)
    )
    proposals_df = _parse_table_proposals(
        replies, "labels", _extract(reply_body, _FIRST_BRACKETS), "label"
    )
    answers_df = _join_first_entries(
        catalog, _explode_entries(proposals_df).filter(col("answer").isin(*ROLES))
    )

    unlabelled_df = (
        answers_df.groupBy("table_name")
        .agg(count("answer").alias("labels"))
        .filter("labels = 0")
    )
    reasons_df = proposals_df.selectExpr(
        "table_name",
        "IF(entries IS NULL, 'unusable reply', 'no valid label') AS reason",
    )
    return LabellingResult(
        answers_df.filter("answer IS NOT NULL").selectExpr(
            *LABEL_COLUMNS, "answer AS label"
        ),
        unlabelled_df.join(reasons_df, "table_name", "left")
        .select("table_name", "reason")
        .fillna("no reply", "reason"),
    )


def parse_reported_anomalies(
    catalog: DataFrame, replies: DataFrame, run: Run
) -> DataFrame:
    """Return at most one verdict per column. A reply without braces means no anomaly; malformed JSON is dropped."""
    latest_df = _latest(replies, "anomaly", LABEL_COLUMNS).join(
        catalog, list(LABEL_COLUMNS), "left_semi"
    )
    extracted_df = latest_df.filter("reply IS NOT NULL").withColumn(
        "text", _extract("reply", _OUTERMOST_BRACES)
    )
    verdict = col("verdict")
    has_no_json = col("is_silent")
    parsed_df = with_computed_once(
        extracted_df,
        verdict=parse_strict_json(extracted_df.text),
        is_silent=extracted_df.text.isNull(),
    )
    score = parse_double(strip_whitespace(json_field(verdict, "confidence_score")))
    return parsed_df.filter(has_no_json | verdict.isNotNull()).select(
        col("table_name").alias("table"),
        col("column_name").alias("column"),
        when(has_no_json, NO_ANOMALY)
        .otherwise(json_field(verdict, "reason"))
        .alias("reason"),
        when(has_no_json, "Low")
        .otherwise(json_field(verdict, "severity"))
        .alias("severity"),
        zeroifnull(score).alias("confidence_score"),
        lit(run.iso_time).alias("detected_at"),
    )


def _extract(text: str | Column, pattern: str) -> Column:
    return blank_to_null(regexp_extract(text, pattern, 1))


def _latest(replies: DataFrame, task: str, key_columns: tuple[str, ...]) -> DataFrame:
    order_columns = ("received_at", "reply_id")
    return get_latest_rows(
        replies.filter(col("task") == task).select(
            *key_columns, *order_columns, "reply"
        ),
        key_columns,
        order_columns,
    )


def _parse_table_proposals(
    replies: DataFrame, task: str, proposal_json: Column, answer_field: str
) -> DataFrame:
    """Parse each table's latest reply into ``entries``, which is null unless ``proposal_json`` is a strict JSON array."""

    def parse_entry(element: Column) -> Column:
        column_key = lower(json_field(element, "column_name"))
        return struct(
            column_key.alias("column_key"),
            json_field(element, answer_field).alias("answer"),
        )

    extracted_df = _latest(replies, task, ("table_name",)).select(
        "table_name", proposal_json.alias("text")
    )
    return pin(
        extracted_df.select(
            "table_name",
            transform(
                json_elements(parse_strict_json(extracted_df.text)), parse_entry
            ).alias("entries"),
        )
    )


def _explode_entries(proposals: DataFrame) -> DataFrame:
    exploded_df = proposals.selectExpr(
        "table_name", "posexplode(entries) AS (place, entry)"
    )
    return exploded_df.select("table_name", "place", "entry.*")


def _join_first_entries(catalog: DataFrame, entries: DataFrame) -> DataFrame:
    join_keys = ["table_name", "column_key"]
    first_entries_df = entries.groupBy(*join_keys).agg(
        min_by("answer", "place").alias("answer")
    )
    return catalog.withColumn("column_key", lower("column_name")).join(
        first_entries_df, join_keys, "left"
    )
