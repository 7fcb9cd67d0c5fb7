"""Load landing files into bronze tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assayer.isolation import get_root_cause_message, map_concurrently, run_concurrently
from assayer.operators.frames import create_local_dataframe
from assayer.runs import Run, utc_now
from assayer.sources.csv_files import read_csv_text
from assayer.sources.declared import (
    LOADED,
    DeclaredField,
    conform_to_schema,
    parse_lines,
)
from assayer.sources.folders import exists
from assayer.sources.lake import Schema, TableNames, sanitize_table_name
from assayer.sources.landing import LandingFile, list_landing_files
from assayer.tables import parse_table_names

AUDIT_FOLDER = "_audit"
AUDIT_SCHEMA = """
    file_name string, table_name string, status string, records bigint, error string, start_time string,
    end_time string
"""
QUARANTINE_SUFFIX = "_quarantine"


def ingest_folder(
    folder: str,
    bronze: Schema,
    log_folder: str | None = None,
    run: Run | None = None,
    tables: TableNames = None,
) -> DataFrame:
    """Overwrite one bronze table per supported file, and return an audit log with one row per file.

    A failed file does not block the others. If several files map to the same table, the last by name is loaded
    and the rest are marked as failed to prevent silent overwrites. The audit log is also written as JSON to a
    timestamped path in ``log_folder``, which defaults to ``_audit`` in the landing folder. ``tables`` limits the load
    to the files for those tables. Table names are sanitized for the catalog: ``sales-2024`` becomes ``sales_2024``.
    """
    spark, run = bronze.spark, run or Run()
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no landing folder {folder}")
    bronze.create()
    selected_tables = parse_table_names(tables)
    files = [
        file
        for file in list_landing_files(spark, folder)
        if file.format and (not selected_tables or file.table in selected_tables)
    ]
    file_by_table = {sanitize_table_name(file.table): file for file in files}
    audit_df = create_local_dataframe(
        spark,
        map_concurrently(
            spark, files, lambda file: _ingest_with_audit(file, file_by_table, bronze)
        ),
        AUDIT_SCHEMA,
    )
    log_folder = log_folder or f"{folder.rstrip('/')}/{AUDIT_FOLDER}"
    audit_df.write.json(
        f"{log_folder}/audit_log_{run.started:%Y%m%d_%H%M%S}_{run.execution_id}.json",
        mode="append",
    )
    return audit_df


def ingest_file(file: LandingFile, bronze: Schema) -> DataFrame:
    """Overwrite the file's bronze table and return it, after verifying that its schema matches the source."""
    source_df = file.read(bronze.spark)
    if not source_df.columns:
        raise ValueError(f"{file} has no columns")
    stored_df = bronze.overwrite(file.table, source_df)
    expected = source_df.schema.simpleString()
    actual = stored_df.schema.simpleString()
    if actual != expected:
        raise TypeError(
            f"{file} has the columns {expected}, but was stored as {actual}"
        )
    return stored_df


def ingest_csv(
    file: LandingFile, bronze: Schema, column_types: Mapping[str, str]
) -> DataFrame:
    """Overwrite the file's bronze table using inferred types, and return its rows cast to ``column_types``.

    Returned values are cast from the raw CSV text, so they are not affected by types inferred from other rows.
    """
    ingest_file(file, bronze)
    return conform_to_schema(read_csv_text(bronze.spark, file.path), column_types)


def ingest_lines(
    lines_df: DataFrame,
    line_column: str,
    fields: Sequence[DeclaredField],
    bronze: Schema,
    table: str,
) -> DataFrame:
    """Load lines that match the declared schema into ``table``, and the rest into ``<table>_quarantine``.

    Quarantined lines keep their raw text and get a ``reason`` column. Returns every line with its ``status``.
    """
    parsed_df = parse_lines(lines_df, line_column, fields)
    is_loaded = col("status") == LOADED
    run_concurrently(
        bronze.spark,
        lambda: bronze.overwrite(
            table, parsed_df.filter(is_loaded).select(*[field.name for field in fields])
        ),
        lambda: bronze.overwrite(
            table + QUARANTINE_SUFFIX,
            parsed_df.filter(~is_loaded).select(*lines_df.columns, "reason"),
        ),
    )
    return parsed_df


def _ingest_with_audit(
    file: LandingFile, file_by_table: dict[str, LandingFile], bronze: Schema
) -> tuple:
    start_time = _utc_timestamp()
    selected_file = file_by_table[sanitize_table_name(file.table)]
    try:
        if selected_file != file:
            raise FileExistsError(f"{selected_file} is loaded into the same table")
        outcome = ("Success", ingest_file(file, bronze).count(), "")
    except Exception as error:
        outcome = ("Failed", 0, get_root_cause_message(error))
    return (
        file.name,
        f"{bronze.name}.{file.table}",
        *outcome,
        start_time,
        _utc_timestamp(),
    )


def _utc_timestamp() -> str:
    return utc_now().isoformat(sep=" ", timespec="microseconds")
