"""Order-dependent operations that avoid sorting a large group in a single task.

A plain window sends each group to one task, and a group may be the whole table. These operators
range-partition the rows into sorted blocks of similar size instead. Windows run within each block,
and one or two rows per block carry state across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from assayer.session import pin, get_shuffle_partitions

GROUP_SIZE_SAMPLE_FRACTION = 0.01
SAMPLED_PER_BLOCK = 32


def _with_group_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_block``, the range partition ID, and ``_group``, a null-safe grouping key."""
    partitioned_df = df.repartitionByRange(*keys, *order)
    return partitioned_df.withColumns(
        {"_block": spark_partition_id(), "_group": struct(*keys) if keys else lit(0)}
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Add ``<name>_upto`` (inclusive running total) and ``<name>_total`` per group for each of ``sum_columns``.

    Rows must be unique on ``keys`` and ``order``, as they are in a table of value counts.
    """
    # Range boundaries are sampled, so materialize the blocks before two branches of the plan read them.
    blocks_df = pin(_with_group_blocks(df, keys, order))
    running_window_sql = "PARTITION BY _group ORDER BY _block"
    offsets_df = (
        blocks_df.groupBy("_group", "_block")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
        .selectExpr(
            "_group",
            "_block",
            *[
                f"sum({name}) OVER ({running_window_sql}) - {name} AS {name}_upto"
                for name in sum_columns
            ],
            *[
                f"sum({name}) OVER (PARTITION BY _group) AS {name}_total"
                for name in sum_columns
            ],
        )
    )
    block_window = (
        Window.partitionBy("_group", "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_upto": col(f"{name}_upto") + F.sum(name).over(block_window)
        for name in sum_columns
    }
    return (
        blocks_df.join(offsets_df, ["_group", "_block"])
        .withColumns(running_totals)
        .drop("_group", "_block")
    )


def find_sequence_violations(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    offends: Callable[[Column], Column],
    descending: Collection[str] = (),
) -> DataFrame:
    """Return the rows where ``offends(previous)`` is true, with the preceding row in a ``previous`` struct.

    The first row of a group has no predecessor and is never a violation. Rows that tie on ``keys`` and
    ``order`` must be exact duplicates. All rows are shuffled once.
    """
    row_struct = struct(*df.columns)
    sort_columns = [desc(name) if name in descending else asc(name) for name in order]
    previous = col("previous")
    is_violation = previous.isNotNull() & offends(previous)
    if keys and _has_only_small_groups(df, keys):
        group_window = Window.partitionBy(*keys).orderBy(*sort_columns)
        return df.withColumn("previous", lag(row_struct).over(group_window)).filter(
            is_violation
        )

    for key in keys:
        is_violation &= previous[key].eqNullSafe(col(key))

    # Break ties by source partition so that heavily duplicated rows can spread across multiple blocks.
    blocks_df = _with_blocks(
        df.withColumn("_source", spark_partition_id()),
        [*keys, *order, "_source"],
        descending,
    )
    block_window = Window.partitionBy("_block").orderBy(*keys, *sort_columns)
    candidates_df = (
        # Assign one block per task; hash partitioning would give some tasks several blocks and others none.
        blocks_df.repartitionById(get_shuffle_partitions(df.sparkSession), "_block")
        .withColumns(
            {
                "previous": lag(row_struct).over(block_window),
                "_next": lead("_block").over(block_window),
            }
        )
        .withColumn("_at_border", previous.isNull() | col("_next").isNull())
        .filter(col("_at_border") | is_violation)
    )
    # The first and last rows of all blocks share one small window partition; other rows stay partitioned by block.
    boundary_window = Window.partitionBy(
        when(~col("_at_border"), col("_block"))
    ).orderBy("_block", previous.isNotNull())
    with_previous_df = candidates_df.withColumn(
        "previous", coalesce(previous, lag(row_struct).over(boundary_window))
    )
    return with_previous_df.filter(is_violation).select(*df.columns, "previous")


def _with_blocks(
    df: DataFrame, order: Sequence[str], descending: Collection[str]
) -> DataFrame:
    """Add a ``_block`` ID in sort order by binary search over sampled boundaries, without shuffling the rows."""
    names = list(dict.fromkeys(order))
    num_blocks = get_shuffle_partitions(df.sparkSession)
    sort_key = struct(*names)

    def precedes(first: Column, second: Column) -> Column:
        operands = [
            (
                (second[name], first[name])
                if name in descending
                else (first[name], second[name])
            )
            for name in names
        ]
        left, right = zip(*operands, strict=True)
        return struct(*left) < struct(*right)

    sample_df = df.sample(
        min(1.0, SAMPLED_PER_BLOCK * num_blocks / max(df.count(), 1)), seed=0
    )
    sorted_keys = array_sort(
        collect_list(sort_key),
        lambda a, b: precedes(b, a).cast("int") - precedes(a, b).cast("int"),
    )
    boundaries_sql = f"transform(sequence(1L, {num_blocks}), block -> get(sampled, int(block * size(sampled) DIV {num_blocks})))"
    boundaries_df = pin(
        sample_df.select(sorted_keys.alias("sampled")).selectExpr(
            f"{boundaries_sql} AS borders"
        )
    )

    blocks_df = df.withColumns({"_borders": boundaries_df.scalar(), "_block": lit(0)})
    for bit in reversed(range((num_blocks - 1).bit_length())):
        candidate_block = col("_block") + (1 << bit)
        boundary = get("_borders", candidate_block - 1)
        reaches_boundary = boundary.isNotNull() & ~precedes(sort_key, boundary)
        blocks_df = blocks_df.withColumn(
            "_block", when(reaches_boundary, candidate_block).otherwise(col("_block"))
        )
    return blocks_df.drop("_borders")


def _has_only_small_groups(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether every group fits in a quarter of an average partition, so needs no blocks."""
    group_sizes = (
        df.sample(GROUP_SIZE_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("rows"))
    )
    return bool(
        group_sizes.select(
            F.max("rows") * 4 * get_shuffle_partitions(df.sparkSession) <= F.sum("rows")
        ).first()[0]
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ``order``, with nulls sorting first.

    Partial aggregation means each task emits one row per group, however many versions it reads.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)
