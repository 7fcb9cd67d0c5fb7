"""Keep bronze and silver tables up to date from a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from assayer.operators.ordering import get_latest_rows
from assayer.sources.lake import Schema
from assayer.sources.merges import ShardedTable
from assayer.streaming.feeds import Schedule, StreamJob

AUDIT_SUFFIX = "_audit"
BATCH_COLUMN = "ingest_batch"

# Spark assigns this ID when it creates a query's checkpoint and preserves it across restarts.
_STREAM_ID_PROPERTY = "sql.streaming.queryId"


def append_to_bronze(
    stream_df: DataFrame,
    bronze: Schema,
    metadata: Schema,
    table: str,
    schedule: Schedule,
) -> StreamJob:
    """Append every incoming row exactly once, and log each batch's ``records`` count in ``<table>_audit``.

    Both tables are partitioned by batch, so a batch replayed after a crash overwrites its own partition. The
    partition value includes the query ID, so a query with a new checkpoint never overwrites earlier batches.
    """
    bronze.create_table(
        table,
        StructType(list(stream_df.schema.fields)).add(BATCH_COLUMN, "string"),
        [BATCH_COLUMN],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = lit(
            f"{batch_df.sparkSession.sparkContext.getLocalProperty(_STREAM_ID_PROPERTY)}_{batch_id}"
        )
        bronze.replace_partitions(
            table, batch_df.withColumn(BATCH_COLUMN, batch_key), [BATCH_COLUMN]
        )
        written_df = bronze.read(table).filter(col(BATCH_COLUMN) == batch_key)
        audit_df = written_df.selectExpr(
            "count(*) AS records", "current_timestamp() AS stored_at"
        )
        metadata.replace_partitions(
            table + AUDIT_SUFFIX,
            audit_df.withColumn(BATCH_COLUMN, batch_key),
            [BATCH_COLUMN],
        )

    return schedule.start(
        stream_df, write_batch, lambda: bronze.read(table).drop(BATCH_COLUMN)
    )


def upsert_latest(
    stream_df: DataFrame,
    silver: Schema,
    table: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    shard: Column,
    schedule: Schedule,
) -> StreamJob:
    """Upsert the latest whole row for each key, ranked by ``order_by`` with nulls lowest.

    The existing row is ranked with the incoming ones, so stale versions, duplicates and replays have no effect.
    """
    target = ShardedTable(silver, table, stream_df.schema, shard)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        target.merge(
            batch_df,
            lambda existing_df, updates_df: get_latest_rows(
                existing_df.unionByName(updates_df), keys, order_by
            ),
        )

    return schedule.start(stream_df, write_batch, target.read)
