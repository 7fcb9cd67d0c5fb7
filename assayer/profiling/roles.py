"""Infer each column's role from its name, type and values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from assayer.functions.parsing import ISO_DATE_PATTERN, anchor_pattern
from assayer.functions.sql_text import quote_text
from assayer.operators.cells import collect_by_column, collect_column_aggregates
from assayer.operators.frames import create_local_dataframe
from assayer.rules.frequencies import compute_distinct_counts
from assayer.tables import TableColumn

PRIMARY_KEY, PII, TIMESTAMP, MEASURE, CATEGORY = ROLES = (
    "primary_key",
    "pii",
    "timestamp",
    "measure",
    "category",
)
LABEL_SCHEMA = "table_name string, column_name string, label string"

# Column name substrings that indicate PII, and a pattern for email addresses and phone numbers.
PII_KEYWORDS = ("name", "mail", "phone", "address", "ssn", "iban", "passport", "birth")
CONTACT_PATTERN = r"[^@ ]++@[^@ ]++|\+[0-9 ()/-]{8,}+"

# Raw tables can contain duplicate keys, so strict uniqueness is not required.
KEY_UNIQUENESS_THRESHOLD = 0.9
PATTERN_MATCH_THRESHOLD = 0.5


def infer_column_roles(columns: Sequence[TableColumn]) -> DataFrame:
    """Return one ``label`` per column: the first match of timestamp, primary_key, pii and measure, else category.

    All columns are profiled in a single scan. Distinct counts are computed only for the remaining key candidates.
    """
    stats = collect_column_aggregates(columns, _build_role_aggregates)
    key_candidates = [
        column for column in columns if _is_key_like(column) and stats[column].is_filled
    ]
    distinct_stats = (
        collect_by_column(compute_distinct_counts(key_candidates), key_candidates)
        if key_candidates
        else {}
    )
    key_columns = {
        column
        for column, row in distinct_stats.items()
        if row.observed >= KEY_UNIQUENESS_THRESHOLD
    }
    rows = [
        (*column.label, _infer_role(column, stats[column], column in key_columns))
        for column in columns
    ]
    return create_local_dataframe(columns[0].table.spark, rows, LABEL_SCHEMA)


def _is_key_like(column: TableColumn) -> bool:
    name = column.name.lower()
    return name == "id" or name.endswith(("_id", "key"))


def _build_role_aggregates(column: TableColumn) -> dict[str, str]:
    trimmed = f"trim({column.sql})"

    def build_pattern_check(prefilter: str, pattern: str) -> str:
        """Build SQL that tests whether enough values match. The cheap prefilter skips the regex for most values."""
        match_rate = f"try_divide(count_if(({prefilter}) AND {trimmed} RLIKE {quote_text(pattern)}), count({column.sql}))"
        return (
            f"{match_rate} >= {PATTERN_MATCH_THRESHOLD}" if column.is_text else "false"
        )

    has_contact_info = build_pattern_check(
        f"contains({trimmed}, '@') OR startswith({trimmed}, '+')",
        anchor_pattern(CONTACT_PATTERN),
    )
    return {
        "is_filled": (
            f"bool_and({column.sql} IS NOT NULL)" if _is_key_like(column) else "false"
        ),
        "holds_dates": build_pattern_check(
            f"substr({trimmed}, 5, 1) = '-'", rf"\A{ISO_DATE_PATTERN}"
        ),
        "is_personal": (
            "true"
            if any(keyword in column.name.lower() for keyword in PII_KEYWORDS)
            else has_contact_info
        ),
    }


def _infer_role(column: TableColumn, stats: Row, is_key: bool) -> str:
    if column.is_temporal or stats.holds_dates:
        return TIMESTAMP
    if is_key:
        return PRIMARY_KEY
    if stats.is_personal:
        return PII
    return MEASURE if column.is_numeric and not _is_key_like(column) else CATEGORY
