"""Clean individual columns and report the outcome for each value."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit, trim, when

from assayer.functions.parsing import is_full_match, parse_date
from assayer.functions.text import tidy_code, tidy_flag, tidy_text
from assayer.operators.cells import COLUMN_NO, with_column_names, melt
from assayer.operators.lookups import lookup_join
from assayer.tables import TableColumn


def normalise_texts(columns: Sequence[TableColumn]) -> DataFrame:
    """Return one row per non-null cell with its ``row_key``, ``cleaned_value`` and a ``changed`` flag."""
    cells_df = melt(columns, with_row_key=True).filter("value IS NOT NULL")
    cleaned_df = cells_df.withColumn("cleaned_value", tidy_text(col("value")))
    changes_df = cleaned_df.selectExpr(
        COLUMN_NO, "row_key", "cleaned_value", "NOT cleaned_value <=> value AS changed"
    )
    return with_column_names(changes_df, columns)


def normalise_flags(columns: Sequence[TableColumn]) -> DataFrame:
    """Return one row per cell with its ``row_key``, parsed ``flag`` and ``state`` (ok, unrecognised or missing)."""
    flags_df = melt(columns, with_row_key=True).withColumn(
        "flag", tidy_flag(col("value"))
    )
    state = (
        when(col("flag").isNotNull(), "ok")
        .when(trim("value") != "", "unrecognised")
        .otherwise("missing")
    )
    return with_column_names(
        flags_df.select(COLUMN_NO, "row_key", "flag", state.alias("state")), columns
    )


def normalise_keys(column: TableColumn, pattern: str) -> DataFrame:
    """Return the ``cleaned_key``, an ``is_valid`` flag and ``id_count`` for each row of the table.

    ``id_count`` is the number of distinct row keys that share the cleaned key, so a value above 1 indicates a
    key collision after cleaning. Only the few colliding keys are joined back to the rows.
    """
    table = column.table
    keys_df = table.frame.select(
        table.row_key.value.alias("row_key"),
        tidy_code(column.value).alias("cleaned_key"),
    )
    id_counts_df = (
        keys_df.dropna()
        .groupBy("cleaned_key")
        .agg(count_distinct("row_key").alias("id_count"))
    )
    key = col("cleaned_key")
    return lookup_join(
        keys_df, id_counts_df.filter("id_count > 1"), ["cleaned_key"], "left"
    ).select(
        lit(table.name).alias("table_name"),
        "row_key",
        key,
        (key.isNotNull() & is_full_match(key, pattern)).alias("is_valid"),
        when(key.isNotNull(), coalesce("id_count", lit(1))).alias("id_count"),
    )


def with_filled_dates(
    column: TableColumn,
    date_formats: Sequence[str],
    fallback: TableColumn,
    default: date,
) -> DataFrame:
    """Return the table with a string column parsed as dates and a ``date_source`` column recording their origin.

    Values that match none of the ``date_formats`` use the ``fallback`` column's date, or ``default`` if that is null.
    """
    parsed_df = column.table.frame.withColumn(column.name, trim(column.value))
    parsed_df = parsed_df.withColumn(
        column.name, parse_date(column.value, date_formats)
    )
    source = when(column.value.isNotNull(), "parsed").when(
        fallback.value.isNotNull(), fallback.name
    )
    return parsed_df.withColumns(
        {
            column.name: coalesce(
                column.value, fallback.value.cast("date"), lit(default)
            ),
            "date_source": source.otherwise("default"),
        }
    )
