"""Refresh the metadata schema: the rule catalog, and each column's type, role and anomaly verdict.

Results come from either data profiling or recorded language model replies. The target table is always
overwritten, even when the result is empty, so it never contains stale rows from a previous run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assayer.isolation import run_concurrently
from assayer.learning.columns import learn_roles
from assayer.operators.frames import create_local_dataframe, union_all
from assayer.plans.skips import SkipLog
from assayer.profiling.anomalies import VERDICT_SCHEMA, detect_column_anomalies
from assayer.profiling.roles import LABEL_SCHEMA, infer_column_roles
from assayer.profiling.types import TYPE_CHECK_SCHEMA, infer_types
from assayer.replies.columns import (
    parse_proposed_labels,
    parse_proposed_types,
    parse_reported_anomalies,
)
from assayer.replies.requests import (
    REQUEST_SCHEMA,
    SAMPLE_REQUEST_SCHEMA,
    model_requests,
    build_sample_requests,
)
from assayer.rules.catalog import create_catalog_dataframe
from assayer.runs import Run
from assayer.session import pin
from assayer.sources.lake import Schema, TableNames
from assayer.tables import Table, parse_table_names

RULE_CATALOG = "rule_catalog"
TYPE_CHECKS = "inferred_schema_validation"
COLUMN_LABELS = "column_metadata_labels_silverlayer"
UNLABELLED_TABLES = "tables_without_labels"
ANOMALY_LOG = "ai_anomaly_detection_log"
MODEL_REQUESTS = "model_requests"
ANOMALY_REQUESTS = "anomaly_requests"


def publish_rule_catalog(metadata: Schema) -> DataFrame:
    """Write the catalog's rules with their display names, descriptions, SQL templates and dimensions."""
    return metadata.overwrite(RULE_CATALOG, create_catalog_dataframe(metadata.spark))


def check_types(
    source: Schema, metadata: Schema, tables: TableNames = None
) -> DataFrame:
    """Compare each column's declared type with the type inferred from its values."""
    return _write_reports(
        source,
        metadata,
        tables,
        TYPE_CHECKS,
        TYPE_CHECK_SCHEMA,
        lambda table: pin(infer_types(table.columns())),
    )


def label_columns(
    source: Schema, metadata: Schema, tables: TableNames = None
) -> DataFrame:
    """Assign each column one role based on its name, type and values."""
    return _write_reports(
        source,
        metadata,
        tables,
        COLUMN_LABELS,
        LABEL_SCHEMA,
        lambda table: infer_column_roles(table.columns()),
    )


def detect_anomalies(
    source: Schema, metadata: Schema, tables: TableNames = None, run: Run | None = None
) -> DataFrame:
    """Write one anomaly verdict per column, based on a full scan of its values."""
    run = run or Run()
    return _write_reports(
        source,
        metadata,
        tables,
        ANOMALY_LOG,
        VERDICT_SCHEMA,
        lambda table: detect_column_anomalies(table, run),
    )


def store_model_requests(
    source: Schema, metadata: Schema, tables: TableNames = None
) -> DataFrame:
    """Write the language model requests for each table and column, including their profiles."""
    return _write_reports(
        source,
        metadata,
        tables,
        MODEL_REQUESTS,
        REQUEST_SCHEMA,
        lambda table: pin(model_requests([table])),
    )


def store_anomaly_requests(
    source: Schema, metadata: Schema, tables: TableNames = None
) -> DataFrame:
    """Write one anomaly request per column, including the column's values from a sample of its table."""
    schema = SAMPLE_REQUEST_SCHEMA
    return _write_reports(
        source,
        metadata,
        tables,
        ANOMALY_REQUESTS,
        schema,
        lambda table: pin(build_sample_requests(table)),
    )


def check_types_from_replies(
    catalog: DataFrame, replies: DataFrame, metadata: Schema, tables: TableNames = None
) -> DataFrame:
    """Compare each catalog column's declared type with the type proposed in the latest reply."""
    return metadata.overwrite(
        TYPE_CHECKS,
        parse_proposed_types(
            _filter_by_tables(catalog, tables), _filter_by_tables(replies, tables)
        ),
    )


def label_columns_from_replies(
    catalog: DataFrame, replies: DataFrame, metadata: Schema, tables: TableNames = None
) -> DataFrame:
    """Write the roles proposed in the latest replies, and separately the unlabelled tables with their reasons."""
    labelling = parse_proposed_labels(
        _filter_by_tables(catalog, tables), _filter_by_tables(replies, tables)
    )
    labels_df, _ = run_concurrently(
        metadata.spark,
        lambda: metadata.overwrite(COLUMN_LABELS, labelling.labels),
        lambda: metadata.overwrite(UNLABELLED_TABLES, labelling.unlabelled_tables),
    )
    return labels_df


def detect_anomalies_from_replies(
    catalog: DataFrame,
    replies: DataFrame,
    metadata: Schema,
    tables: TableNames = None,
    run: Run | None = None,
) -> DataFrame:
    """Write the anomaly verdict from the latest reply for each catalog column."""
    verdicts_df = parse_reported_anomalies(
        _filter_by_tables(catalog, tables),
        _filter_by_tables(replies, tables),
        run or Run(),
    )
    return metadata.overwrite(ANOMALY_LOG, verdicts_df)


def label_columns_from_steward_labels(
    catalog: DataFrame, metadata: Schema
) -> DataFrame:
    """Write a role for every catalog column, learned from the columns labelled by data stewards."""
    labels_df = learn_roles(catalog).select(
        "table_name", "column_name", "label", "confidence", "column_id", "subset"
    )
    return metadata.overwrite(COLUMN_LABELS, labels_df)


def _write_reports(
    source: Schema,
    metadata: Schema,
    tables: TableNames,
    target_table: str,
    schema: str,
    build_report: Callable[[Table], DataFrame],
) -> DataFrame:
    """Write the reports for all readable tables. ``build_report`` must read its input eagerly."""
    skip_log = SkipLog(metadata, target_table)
    reports = skip_log.survivors(skip_log.open(source, tables), build_report)
    return metadata.overwrite(
        target_table,
        union_all([create_local_dataframe(source.spark, [], schema), *reports]),
    )


def _filter_by_tables(df: DataFrame, tables: TableNames) -> DataFrame:
    table_names = parse_table_names(tables)
    return df.filter(col("table_name").isin(table_names)) if table_names else df
