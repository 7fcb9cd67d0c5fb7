"""Table discovery: column metadata, preview values and table sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from assayer.isolation import map_concurrently
from assayer.operators.distinct import bitmap_distinct_count, bitmap_bucket
from assayer.operators.frames import create_local_dataframe, union_all
from assayer.tables import Table, list_columns, group_by_key

ROW_ID = "row_id"

_DESCRIPTION_SCHEMA = """
    table_name string, column_name string, ordinal int, data_type string, shared_by string, preview_value string
"""


def describe_columns(tables: Sequence[Table]) -> DataFrame:
    """Return each top-level column's ordinal, type, ``preview_value`` and the tables with a column of that name.

    All preview values for a table come from the first row Spark returns, and the scan stops there.
    """
    columns_by_name = group_by_key(
        list_columns(tables), lambda column: column.name.lower()
    )
    shared_by = {
        name: ",".join(sorted({column.table.name for column in columns}))
        for name, columns in columns_by_name.items()
    }
    spark = tables[0].spark
    rows = [
        (
            *column.label,
            index + 1,
            column.type_name,
            shared_by[column.name.lower()],
            preview and preview[index],
        )
        for table, preview in zip(
            tables, map_concurrently(spark, tables, _first_row), strict=True
        )
        for index, column in enumerate(table.columns())
    ]
    return create_local_dataframe(spark, rows, _DESCRIPTION_SCHEMA)


def _first_row(table: Table) -> Row | None:
    return table.frame.select(
        *[column.as_text().value for column in table.columns()]
    ).first()


def with_row_ids(table: Table) -> Table:
    """Add a ``row_id`` that is unique even across duplicate rows, and use it as the row key in reports.

    IDs depend on the physical data layout, so they need no shuffle but are only stable until the files change.
    """
    return replace(
        table,
        frame=table.frame.withColumn(ROW_ID, monotonically_increasing_id()),
        key=ROW_ID,
    )


def compute_table_sizes(tables: Sequence[Table]) -> DataFrame:
    """Count the rows, distinct row IDs and columns (excluding ``row_id``) of tables that have row IDs."""
    return union_all(
        table.frame.groupBy(bitmap_bucket(col(ROW_ID)))
        .agg(count("*").alias("rows"), bitmap_distinct_count(col(ROW_ID)).alias("ids"))
        .select(
            lit(table.name).alias("table_name"),
            expr("coalesce(sum(rows), 0) AS row_count"),
            expr("coalesce(sum(ids), 0) AS distinct_row_ids"),
            lit(len(table.frame.columns) - 1).alias("column_count"),
        )
        for table in tables
    )
