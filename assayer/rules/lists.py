"""Validate values against approved value lists and foreign keys against reference tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from assayer.functions.numbers import is_finite
from assayer.functions.sql_text import quote_text
from assayer.functions.verdicts import status
from assayer.isolation import map_concurrently
from assayer.operators.cells import COLUMN_NO, LABEL_COLUMNS, with_column_names, melt
from assayer.operators.frames import (
    create_local_dataframe,
    except_distinct,
    collect_if_small,
)
from assayer.operators.lookups import Lookup
from assayer.rules.rows import RowCheck, count_failures, failing_rows
from assayer.session import pin
from assayer.tables import Table, TableColumn, list_columns, group_by_key

MAX_INLINE_ENTRIES = 10_000
MAX_FAILURE_SAMPLES = 10

ColumnKey = tuple[str, str]

_ENTRY_TYPES = {"approved_value": "string", "expected_share": "double"}


class ApprovedValues:
    """Approved value lists for a data lake, as rows of ``table_name``, ``column_name`` and ``approved_value``.

    An entry may also have an ``expected_share`` and ``aliases``. Null and duplicate entries have no effect.
    Lists with up to ``inline_entries`` entries are inlined into the check expressions; larger ones are joined.
    """

    def __init__(self, entries: DataFrame, inline_entries: int = MAX_INLINE_ENTRIES):
        casts = {
            name: col(name).cast(dtype)
            for name, dtype in _ENTRY_TYPES.items()
            if name in entries.columns
        }
        self.entries = entries.filter("approved_value IS NOT NULL").withColumns(casts)
        self.inline_entries = inline_entries
        self._lists_by_table: dict[Table, Mapping[ColumnKey, list[str] | None]] = {}

    @classmethod
    def of(
        cls, spark: SparkSession, lists: Mapping[ColumnKey, Iterable[str]]
    ) -> ApprovedValues:
        """Create approved lists from a mapping keyed by table and column name."""
        rows = [
            (*column_key, value)
            for column_key, values in lists.items()
            for value in values
        ]
        return cls(
            create_local_dataframe(
                spark,
                rows,
                "table_name string, column_name string, approved_value string",
            )
        )

    @classmethod
    def seen_in(cls, columns: Sequence[TableColumn]) -> ApprovedValues:
        """Create approved lists from the columns' distinct values, to validate new rows against trusted data."""
        values_df = with_column_names(
            melt([column.as_text() for column in columns]).distinct(), columns
        )
        return cls(pin(values_df.withColumnRenamed("value", "approved_value")))

    def _inlined(self, entries: DataFrame) -> dict[ColumnKey, list[str]] | None:
        """Collect each column's approved values to the driver, or return None if the total exceeds the inline limit."""
        rows = collect_if_small(
            entries.select(*LABEL_COLUMNS, "approved_value"), self.inline_entries
        )
        if rows is None:
            return None
        rows_by_column = group_by_key(rows, lambda row: row[:2])
        return {
            key: sorted({row.approved_value for row in group})
            for key, group in rows_by_column.items()
        }

    @cached_property
    def _all_lists(self) -> dict[ColumnKey, list[str]] | None:
        return self._inlined(self.entries)

    def _lists(self, table: Table) -> Mapping[ColumnKey, list[str] | None]:
        """Return at least this table's lists, with None as their values if even those are too large to inline."""
        if self._all_lists is not None:
            return self._all_lists
        if table not in self._lists_by_table:
            names = [column.name for column in list_columns([table], with_fields=True)]
            entries_df = self.entries.filter(
                (col("table_name") == table.name) & col("column_name").isin(names)
            )
            keys_df = entries_df.select(*LABEL_COLUMNS).distinct()
            self._lists_by_table[table] = self._inlined(entries_df) or dict.fromkeys(
                map(tuple, keys_df.collect())
            )
        return self._lists_by_table[table]

    def covers(self, column: TableColumn) -> bool:
        return column.label in self._lists(column.table)

    def text_columns(self, tables: Iterable[Table]) -> list[TableColumn]:
        """Return the top-level string columns that have an approved list."""
        return [
            column
            for column in list_columns(tables)
            if column.is_text and self.covers(column)
        ]

    def planned(self) -> ApprovedValues:
        """Return only the entries that have a positive, finite expected share."""
        share = col("expected_share")
        return ApprovedValues(
            self.entries.filter(is_finite(share) & (share > 0)), self.inline_entries
        )

    def entries_for(self, columns: Sequence[TableColumn]) -> DataFrame:
        """Return the columns' entries in melted format: ``column_no``, ``value`` and any other entry fields."""
        index_exprs = [
            f"IF(table_name = {quote_text(column.table.name)} AND column_name = {quote_text(column.name)}, {i}, NULL)"
            for i, column in enumerate(columns)
        ]
        indexed_df = self.entries.withColumn(
            COLUMN_NO, expr(f"explode(array({', '.join(index_exprs)}))")
        )
        return (
            indexed_df.dropna(subset=COLUMN_NO)
            .drop(*LABEL_COLUMNS)
            .withColumnRenamed("approved_value", "value")
        )

    def check(self, column: TableColumn) -> RowCheck:
        """Build a check that non-null values, cast to string, are approved. Without a list, they all fail."""
        text = column.as_text()
        values = self._lists(column.table).get(column.label, [])
        if values is None:
            return build_membership_check(
                text,
                self.entries_for([column]).select("value").distinct(),
                fail_if_found=False,
            )
        fail_sql = (
            f"{text.sql} NOT IN ({', '.join(map(quote_text, values))})"
            if values
            else f"{text.sql} IS NOT NULL"
        )
        return RowCheck(column, expr(fail_sql), {"failed_value": text.value})


def build_membership_check(
    column: TableColumn, values_df: DataFrame, fail_if_found: bool
) -> RowCheck:
    """Build a check that looks up non-null values in ``values_df``, which must be distinct but can be any size."""
    flag_col = f"_found_{uuid.uuid4().hex}"
    lookup = Lookup(
        values_df.filter("value IS NOT NULL").select(
            "value", lit(True).alias(flag_col)
        ),
        ["value"],
    )
    return RowCheck(
        column,
        column.value.isNotNull() & (col(flag_col).isNotNull() == fail_if_found),
        {"failed_value": column.value},
        prepare=lambda df: lookup.join(df, "left", on=[column.value]),
    )


def build_foreign_key_check(column: TableColumn, reference: TableColumn) -> RowCheck:
    """Build a check that fails non-null keys missing from the reference column.

    Only the distinct keys of each side are shuffled. The rows are then joined to the set of orphan
    keys, which is usually small even when the reference table is very large.
    """
    keys_df, reference_df = (
        side.table.frame.select(side.value.alias("value"))
        for side in (column, reference)
    )
    return build_membership_check(
        column, except_distinct(keys_df, reference_df), fail_if_found=True
    )


def find_unapproved_values(
    tables: Sequence[Table], approved: ApprovedValues
) -> DataFrame:
    """Return each value missing from its column's approved list, with its ``row_count`` and ``first_row_key``."""
    failures_df = _find_unapproved_rows(
        [approved.check(column) for column in approved.text_columns(tables)], tables[0]
    )
    return failures_df.groupBy(*LABEL_COLUMNS, "failed_value").agg(
        F.count("*").alias("row_count"), F.min("row_key").alias("first_row_key")
    )


def sample_failures(
    tables: Sequence[Table], approved: ApprovedValues, limit: int = MAX_FAILURE_SAMPLES
) -> DataFrame:
    """Return each list's total ``failure_count`` and first ``limit`` failing rows, numbered from 1 by ``sample_no``.

    A list with no failures yields one row with ``sample_no`` 0. Each task applies the limit before the shuffle.
    """
    spark = tables[0].spark
    batches = group_by_key(
        map(approved.check, approved.text_columns(tables)),
        lambda check: check.column.table,
    ).values()
    failure_counts = [
        (check, counts.failed)
        for batch, batch_counts in zip(
            batches, map_concurrently(spark, batches, count_failures), strict=True
        )
        for check, counts in zip(batch, batch_counts, strict=True)
    ]
    counts_df = create_local_dataframe(
        spark,
        [(*check.column.label, count) for check, count in failure_counts],
        "table_name string, column_name string, failure_count bigint",
    )
    row_number = F.row_number().over(
        Window.partitionBy(*LABEL_COLUMNS).orderBy("row_key", "failed_value")
    )
    failures_df = _find_unapproved_rows(
        [check for check, count in failure_counts if count], tables[0]
    )
    samples_df = failures_df.withColumn("sample_no", row_number).filter(
        col("sample_no") <= limit
    )
    return counts_df.join(samples_df, list(LABEL_COLUMNS), "left").select(
        *LABEL_COLUMNS,
        coalesce("sample_no", lit(0)).alias("sample_no"),
        status(col("failure_count") == 0),
        "failure_count",
        "row_key",
        "failed_value",
    )


def _find_unapproved_rows(
    checks: Sequence[RowCheck], fallback_table: Table
) -> DataFrame:
    """Call :func:`failing_rows`, preserving the output schema when there are no checks."""
    null_string: Column = lit(None).cast("string")
    return failing_rows(
        checks
        or [RowCheck(fallback_table.row_key, lit(False), {"failed_value": null_string})]
    )
