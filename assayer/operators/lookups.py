"""Skew-tolerant joins against lookup tables of any size with a few rows per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from assayer.functions.sql_text import quote_name
from assayer.operators.frames import any_of, unique_column_name
from assayer.session import pin, get_shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.assayer.lookup.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

MAX_HOT_KEYS = 256
HOT_KEY_SAMPLE_FRACTION = 0.01

_FIXED_WIDTH_TYPES = (
    NumericType | BooleanType | DateType | TimestampType | TimestampNTZType
)


class Lookup:
    """A lookup table with one or a few rows per key, materialized once and sized before joining.

    Tables up to ``spark.assayer.lookup.broadcastBytes`` are broadcast, which avoids shuffling the other
    side. Larger tables use a shuffle join, with hot keys salted across all partitions.
    Joins are null-safe: null keys match each other.
    """

    def __init__(self, frame: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.frame = pin(frame)
        self.bytes, self.has_null_key = _compute_lookup_stats(self.frame, self.keys)

    def is_small(self) -> bool:
        """Return whether the lookup table is within the broadcast threshold."""
        threshold = self.frame.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.bytes <= int(threshold)

    def join(
        self, df: DataFrame, how: str = "inner", on: Sequence[Column] | None = None
    ) -> DataFrame:
        """Join the lookup's non-key columns onto ``df``; ``how`` is any left or inner join type.

        ``on`` gives the join key expressions for ``df`` and defaults to the columns named like the lookup keys.
        """
        join_keys = list(on or [col(quote_name(key)) for key in self.keys])
        key_aliases = [
            unique_column_name(df, f"_lookup_key_{index}")
            for index in range(len(self.keys))
        ]
        salt_columns = unique_column_name(df, "_salt"), unique_column_name(
            df, "_lookup_salt"
        )
        lookup_df = self.frame.withColumnsRenamed(
            dict(zip(self.keys, key_aliases, strict=True))
        )
        key_pairs = zip(join_keys, map(col, key_aliases), strict=True)
        condition = [
            left.eqNullSafe(right) if self.has_null_key else left == right
            for left, right in key_pairs
        ]

        if self.is_small():
            lookup_df = broadcast(lookup_df)
        elif not df.isStreaming:
            row_salt, lookup_salt = _salt_hot_keys(
                df, join_keys, lookup_df, key_aliases
            )
            df, lookup_df = df.withColumn(
                salt_columns[0], row_salt
            ), lookup_df.withColumn(salt_columns[1], lookup_salt)
            condition.append(col(salt_columns[0]) == col(salt_columns[1]))
        return df.join(lookup_df, condition, how).drop(*salt_columns, *key_aliases)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use :class:`Lookup`."""
    return Lookup(lookup_df, keys).join(df, how)


def _compute_lookup_stats(frame: DataFrame, keys: Sequence[str]) -> tuple[int, bool]:
    """Return the estimated in-memory size in bytes, and whether null keys require the slower null-safe join."""
    fixed_bytes = 16 * (len(frame.columns) + 1)
    variable_size_exprs = [
        f"coalesce(octet_length(CAST({quote_name(field.name)} AS STRING)), 0)"
        for field in frame.schema.fields
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    total_bytes = expr(f"sum({' + '.join([f'{fixed_bytes}L', *variable_size_exprs])})")
    null_key_count = count_if(any_of(col(quote_name(key)).isNull() for key in keys))
    return tuple(frame.select(zeroifnull(total_bytes), null_key_count > 0).first())


def _salt_hot_keys(
    df: DataFrame,
    join_keys: Sequence[Column],
    lookup_df: DataFrame,
    keys: Sequence[str],
) -> tuple[Column, Column]:
    """Return salt expressions that spread the hot keys of ``df`` and replicate the matching lookup rows.

    Sampling only affects load balancing: the join result is the same whichever keys are treated as hot.
    A row's salt is derived from its source partition ID, so it is stable across task retries.
    """
    row_hash = xxhash64(
        *[
            key.try_cast(lookup_df.schema[name].dataType)
            for key, name in zip(join_keys, keys, strict=True)
        ]
    )
    key_counts = (
        df.select(row_hash.alias("key_hash"))
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("key_hash")
        .count()
    )
    hot_key_hashes = [
        row.key_hash for row in key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]

    def get_salt_count(key_hash: Column) -> Column:
        return when(
            key_hash.isin(hot_key_hashes), get_shuffle_partitions(df.sparkSession)
        ).otherwise(1)

    all_salts = sequence(lit(0), get_salt_count(xxhash64(*keys)) - 1)
    return pmod(spark_partition_id(), get_salt_count(row_hash)), explode(all_salts)
