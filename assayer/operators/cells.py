"""Process many columns across many tables at once, instead of running one job per column.

Within a plan, a column is identified by ``column_no``, its index in the input list. A small integer
is much cheaper to hash and shuffle than two names; :func:`with_column_names` restores the names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from assayer.functions.sql_text import quote_text
from assayer.operators.frames import create_local_dataframe, union_all
from assayer.tables import Table, TableColumn, group_by_key

COLUMN_NO = "column_no"
LABEL_COLUMNS = ("table_name", "column_name")

AggregateBuilder = Callable[[TableColumn], Mapping[str, str]]


def melt(columns: Sequence[TableColumn], with_row_key: bool = False) -> DataFrame:
    """Unpivot the columns to one row per cell: ``column_no``, ``value`` and, optionally, ``row_key``.

    The columns must have a common type. Each table is scanned once.
    """
    return melt_numbered(list(enumerate(columns)), with_row_key)


def melt_numbered(
    numbered_columns: Sequence[tuple[int, TableColumn]], with_row_key: bool = False
) -> DataFrame:
    """Like :func:`melt`, but for a subset of columns that keep their indices from the full list."""
    by_table = group_by_key(numbered_columns, lambda pair: pair[1].table)
    return union_all(
        _melt_table(table, table_columns, with_row_key)
        for table, table_columns in by_table.items()
    )


def _melt_table(
    table: Table,
    numbered_columns: Sequence[tuple[int, TableColumn]],
    with_row_key: bool,
) -> DataFrame:
    ids = ["row_key"] if with_row_key else []
    wide_df = table.frame.selectExpr(
        *[f"{table.row_key.sql} AS {name}" for name in ids],
        *[f"{column.sql} AS `{index}`" for index, column in numbered_columns],
    )
    return wide_df.unpivot(ids, None, "name", "value").selectExpr(
        f"CAST(name AS INT) AS {COLUMN_NO}", "value", *ids
    )


def aggregate_columns(
    columns: Sequence[TableColumn], build_aggs: AggregateBuilder
) -> DataFrame:
    """Return one row per column with the SQL aggregates defined by ``build_aggs``, scanning each table once."""
    table_dfs = []
    for table, table_columns in group_by_key(
        enumerate(columns), lambda pair: pair[1].table
    ).items():
        column_fields = [
            {COLUMN_NO: index, **build_aggs(column)} for index, column in table_columns
        ]
        structs = [
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"
            for fields in column_fields
        ]
        table_dfs.append(
            table.frame.selectExpr(
                f"array({', '.join(structs)}) AS measured"
            ).selectExpr("inline(measured)")
        )
    return union_all(table_dfs)


def collect_column_aggregates(
    columns: Sequence[TableColumn], build_aggs: AggregateBuilder
) -> dict[TableColumn, Row]:
    """Collect :func:`aggregate_columns` into a dictionary, for statistics needed to build later expressions."""
    return (
        collect_by_column(aggregate_columns(columns, build_aggs), columns)
        if columns
        else {}
    )


def collect_by_column(
    summary_df: DataFrame, columns: Sequence[TableColumn]
) -> dict[TableColumn, Row]:
    """Collect a DataFrame with at most one row per column into a dictionary. Its size is bounded by the schemas."""
    rows = sorted(summary_df.collect(), key=lambda row: row[COLUMN_NO])
    return {columns[row[COLUMN_NO]]: row for row in rows}


def lookup_by_column_no(sql_values: Iterable[object]) -> Column:
    """Return an expression that selects the SQL value at each row's ``column_no``."""
    return expr(f"array({', '.join(map(str, sql_values))})[{COLUMN_NO}]")


def lookup_text_by_column_no(texts: Iterable[str]) -> Column:
    """Return an expression that selects the string at each row's ``column_no``."""
    return lookup_by_column_no(map(quote_text, texts))


def pad_missing_columns(
    summary_df: DataFrame, columns: Sequence[TableColumn]
) -> DataFrame:
    """Append one row of nulls per column, so that columns without values still appear in the next aggregation."""
    padding_df = create_local_dataframe(
        summary_df.sparkSession,
        [(index,) for index in range(len(columns))],
        f"{COLUMN_NO} int",
    )
    return union_all([summary_df, padding_df])


def with_column_names(df: DataFrame, columns: Sequence[TableColumn]) -> DataFrame:
    """Replace ``column_no`` with leading ``table_name`` and ``column_name`` columns."""
    return df.select(
        lookup_text_by_column_no(column.table.name for column in columns).alias(
            "table_name"
        ),
        lookup_text_by_column_no(column.name for column in columns).alias(
            "column_name"
        ),
        *[name for name in df.columns if name != COLUMN_NO],
    )
