"""Data quality checks over the full history of a stream.

A duplicate may arrive months after the original, and a reset clock may be off by decades, so there is no
watermark and aggregation state is never evicted. State is partitioned by key across the executors and should
be kept in the RocksDB state store, which :func:`assayer.build_session` configures.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_date

from assayer.functions.verdicts import status
from assayer.rules.rows import RowCheck, failing_rows
from assayer.sources.lake import Schema
from assayer.sources.merges import ShardedTable, range_shard, upsert_by_key
from assayer.streaming.feeds import Schedule, StreamJob

DAYS_PER_SHARD = 32


def log_violations(
    checks: Mapping[str, RowCheck],
    passthrough_columns: Sequence[str],
    shard: Column,
    results_schema: Schema,
    table: str,
    schedule: Schedule,
) -> StreamJob:
    """Run named checks on a streaming table and log each row key and violated ``rule_name`` once.

    ``passthrough_columns`` are logged too, and must be identical across duplicates of a row. Violations are
    deduplicated against the log itself, so this job keeps no other state.
    """
    key = next(iter(checks.values())).column.table.row_key.name
    details = {name: col(name) for name in passthrough_columns}
    failures_df = failing_rows(
        check.reporting(rule_name=lit(name), **details)
        for name, check in checks.items()
    )
    violations_df = failures_df.select(
        col("row_key").alias(key), "rule_name", *passthrough_columns
    )
    log_table = ShardedTable(results_schema, table, violations_df.schema, shard)
    return schedule.start(
        violations_df,
        lambda batch_df, _: log_table.add_missing(batch_df),
        log_table.read,
    )


def track_daily_quality(
    stream_df: DataFrame,
    event_time_column: str,
    group_columns: Sequence[str],
    failure_conditions: Mapping[str, Column],
    pass_condition: Column,
    results_schema: Schema,
    table: str,
    schedule: Schedule,
) -> StreamJob:
    """Maintain the ``row_count`` and a count for each named failure condition, per event date and group.

    ``pass_condition`` is evaluated on those counts to set the ``status``. Rows with a null event time are excluded.
    """
    window_start = (
        col(event_time_column).cast("date").cast("timestamp_ntz").alias("window_start")
    )
    daily_df = (
        stream_df.filter(col(event_time_column).isNotNull())
        .groupBy(window_start, *group_columns)
        .agg(
            count("*").alias("row_count"),
            *[
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
        )
        .select("*", status(pass_condition))
    )
    shard = range_shard(unix_date(col("window_start").cast("date")), DAYS_PER_SHARD)
    target = ShardedTable(results_schema, table, daily_df.schema, shard)
    return _upsert_aggregates(
        daily_df, ["window_start", *group_columns], target, schedule
    )


def track_duplicate_keys(
    stream_df: DataFrame,
    key: str,
    aggregates: Sequence[Column],
    shard: Column,
    results_schema: Schema,
    table: str,
    schedule: Schedule,
) -> StreamJob:
    """Maintain a table of duplicate keys with their ``occurrences`` count and additional ``aggregates``."""
    duplicates_df = (
        stream_df.groupBy(key)
        .agg(count("*").alias("occurrences"), *aggregates)
        .filter("occurrences > 1")
    )
    return _upsert_aggregates(
        duplicates_df,
        [key],
        ShardedTable(results_schema, table, duplicates_df.schema, shard),
        schedule,
    )


def has_conflict(column: str) -> Column:
    """Return an aggregate that is true if the non-null values differ. Its state is bounded to two values."""
    return ~F.min(column).eqNullSafe(F.max(column))


def _upsert_aggregates(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    target: ShardedTable,
    schedule: Schedule,
) -> StreamJob:
    """Upsert each micro-batch. It holds the full totals for its updated keys, so replaying it is idempotent."""
    return schedule.start(
        aggregated_df,
        lambda batch_df, _: target.merge(batch_df, upsert_by_key(keys)),
        target.read,
    )
