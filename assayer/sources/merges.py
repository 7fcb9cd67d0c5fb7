"""Upserts for plain file-based tables, which do not support MERGE."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from assayer.operators.frames import except_distinct
from assayer.session import pin
from assayer.sources.folders import exists, escape_glob, make_folder, move
from assayer.sources.lake import Schema

SHARD_COLUMN = "shard"
NUM_SHARDS = 4096

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def range_shard(value: Column, range_size: int, num_shards: int = NUM_SHARDS) -> Column:
    """Assign ``range_size`` consecutive values to the same shard, so that recent IDs or dates affect few shards."""
    return coalesce(pmod(floor(value / range_size), lit(num_shards)), lit(0)).cast(
        "int"
    )


def hash_shard(keys: Sequence[str], num_shards: int) -> Column:
    """Assign a shard by hash, for keys that have no useful ordering."""
    return pmod(xxhash64(*keys), lit(num_shards)).cast("int")


def upsert_by_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts rows by ``keys``. The updates must be unique by ``keys``."""

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(
            updates_df,
            [existing_df[key].eqNullSafe(updates_df[key]) for key in keys],
            "left_anti",
        )
        return unchanged_df.unionByName(updates_df)

    return upsert


class ShardedTable:
    """A table partitioned by shard and created if missing. A merge reads and rewrites only the affected shards.

    ``shard`` is an expression over the table's key and must not change for the lifetime of the table.

    Spark overwrites partitions one at a time, so a crash midway could lose data. The merged shards are therefore
    staged in the table's ``_pending`` folder, and an interrupted merge is completed when the table is next opened.
    """

    def __init__(self, schema: Schema, name: str, columns: StructType, shard: Column):
        self.schema = schema
        self.name = name
        self.shard = shard
        schema.create_table(
            name,
            StructType(list(columns.fields)).add(SHARD_COLUMN, "integer"),
            [SHARD_COLUMN],
        )
        self._pending = f"{schema.folder_of(name)}/_pending/shards"
        if exists(schema.spark, f"{self._pending}/_UNFINISHED"):
            self._put_in_place(
                StructType(list(self.read().schema)).add(SHARD_COLUMN, "integer")
            )

    def merge(self, updates_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Write ``merge_fn(existing_df, updates_df)``. The merge is safe to replay if ``merge_fn`` is idempotent."""
        updates_df = pin(updates_df)
        merged_df = self._sharded(merge_fn(self._touched_by(updates_df), updates_df))
        merged_df.write.parquet(self._pending, mode="overwrite")
        make_folder(self.schema.spark, f"{self._pending}/_UNFINISHED")
        self._put_in_place(merged_df.schema)

    def add_missing(self, df: DataFrame) -> None:
        """Append the distinct rows that are not already in the table, without rewriting existing files."""
        df = pin(df)
        self.schema.append(
            self.name, self._sharded(except_distinct(df, self._touched_by(df)))
        )

    def read(self) -> DataFrame:
        return self.schema.read(self.name).drop(SHARD_COLUMN)

    def _put_in_place(self, columns: StructType) -> None:
        spark = self.schema.spark
        pending_df = spark.read.schema(columns).parquet(escape_glob(self._pending))
        self.schema.replace_partitions(self.name, pending_df, [SHARD_COLUMN])
        move(spark, f"{self._pending}/_UNFINISHED", f"{self._pending}/_FINISHED")

    def _touched_by(self, df: DataFrame) -> DataFrame:
        shards = [shard for (shard,) in df.select(self.shard).distinct().collect()]
        return (
            self.schema.read(self.name)
            .filter(col(SHARD_COLUMN).isin(shards))
            .drop(SHARD_COLUMN)
        )

    def _sharded(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SHARD_COLUMN, self.shard).hint("rebalance", SHARD_COLUMN)
