"""Helpers for creating, combining and collecting DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from operator import or_
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.functions.sql_text import quote_name

Item = TypeVar("Item")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of metadata.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their size and needs
    no Python worker to read them.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_like(frame: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same schema, backed by an RDD so Spark still plans and compiles queries."""
    spark = frame.sparkSession
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), frame.schema)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return _tree_reduce(
        list(frames),
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
    )


def except_distinct(frame: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of ``frame`` that are not in ``other``, using null-safe equality.

    Unlike an anti join, this deduplicates before the shuffle, so frequent rows cannot cause skew.
    """
    names = [quote_name(name) for name in frame.columns]
    tagged_df = other.selectExpr(*names, "true AS _known").union(
        frame.selectExpr(*names, "false AS _known")
    )
    return (
        tagged_df.groupBy(*names)
        .agg(F.max("_known").alias("_known"))
        .where("NOT _known")
        .drop("_known")
    )


def with_computed_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references it, but Spark does
    not push those filters below a generator.
    """
    return frame.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a helper column name, appending underscores to ``name`` until it collides with no existing column."""
    existing_names = {column.lower() for column in frame.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return _tree_reduce(list(conditions), or_)


def _tree_reduce(items: Sequence[Item], combine: Callable[[Item, Item], Item]) -> Item:
    """Reduce as a balanced tree, so that plan depth grows logarithmically with the number of items."""
    if not items:
        raise ValueError("Nothing to combine")
    if len(items) == 1:
        return items[0]
    middle = len(items) // 2
    return combine(
        _tree_reduce(items[:middle], combine), _tree_reduce(items[middle:], combine)
    )


def collect_if_small(frame: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most ``limit``; otherwise return None."""
    rows = frame.take(limit + 1)
    return rows if len(rows) <= limit else None
