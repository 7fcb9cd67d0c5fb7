"""Schema contracts: the required columns and data types for each table."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lower, when

from assayer.functions.verdicts import SCHEMA, TYPE_MISMATCH, status
from assayer.operators.frames import create_local_dataframe
from assayer.tables import Table, list_columns

CONTRACT_COLUMNS = ("table_name", "column_name", "expected_type")


def read_contract_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON contract file into a DataFrame with the contract table schema.

    The file is either an array of contract rows or an object that maps each table to a list of columns or to a
    column-to-type mapping: ``{"orders": ["order_id"], "scans": {"scan_id": "bigint"}}``.
    """
    document = json.loads(spark.read.text(path, wholetext=True).first().value)
    if isinstance(document, list):
        rows = [[entry.get(name) for name in CONTRACT_COLUMNS] for entry in document]
    else:
        schemas = {
            table: cols if isinstance(cols, dict) else dict.fromkeys(cols)
            for table, cols in document.items()
        }
        rows = [
            (table, column, type_name)
            for table, cols in schemas.items()
            for column, type_name in cols.items()
        ]
    return create_local_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in CONTRACT_COLUMNS)
    )


def check_contract(tables: Sequence[Table], contract_df: DataFrame) -> DataFrame:
    """Return each distinct contract requirement with its ``actual_type``, ``status`` and ``failure_type``.

    Names and types are compared case-insensitively. A requirement without a type only checks that the column
    exists, and a missing table fails the same way as a missing column. No table data is scanned.
    """
    actual_schema_df = create_local_dataframe(
        contract_df.sparkSession,
        [(*column.label, column.zoneless_type_name) for column in list_columns(tables)],
        "actual_table string, actual_column string, actual_type string",
    )
    join_condition = expr(
        "lower(table_name) = lower(actual_table) AND lower(column_name) = lower(actual_column)"
    )
    failure_type = when(col("actual_type").isNull(), SCHEMA).when(
        lower("expected_type") != col("actual_type"), TYPE_MISMATCH
    )
    joined_df = (
        contract_df.select(*CONTRACT_COLUMNS)
        .distinct()
        .join(actual_schema_df, join_condition, "left")
    )
    return joined_df.select(
        *CONTRACT_COLUMNS,
        "actual_type",
        status(failure_type.isNull()),
        failure_type.alias("failure_type"),
    )
