"""Cluster near-duplicate spellings under the most frequent one, without reference data or pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
)

from assayer.functions.text import trim_and_lower
from assayer.operators.components import connected_components
from assayer.operators.lookups import lookup_join
from assayer.session import pin
from assayer.tables import TableColumn

# Below this length, a single edit too often produces a different word.
MIN_FUZZY_MATCH_LENGTH = 6


def cluster_spellings(
    column: TableColumn, min_length: int = MIN_FUZZY_MATCH_LENGTH
) -> DataFrame:
    """Return each normalised ``spelling`` with its ``row_count``, ``standard_spelling`` and ``group_size``.

    Two spellings are linked if their edit distance is 1 (one insertion, deletion or substitution). Each connected
    component is a group. Its standard spelling is the most frequent one, with ties broken by sort order.
    """
    normalised_df = column.table.frame.select(
        trim_and_lower(column.require_text().value).alias("spelling")
    ).filter("spelling != ''")
    counts_df = normalised_df.groupBy("spelling").agg(count("*").alias("row_count"))
    # Give frequent spellings lower node IDs. Misspellings cluster around them, so components converge faster.
    spellings_df = pin(
        counts_df.withColumn(
            "node", monotonically_increasing_id() - floor(log2("row_count")) * 2**56
        )
    )

    components_df = connected_components(
        _build_single_edit_edges(
            spellings_df.filter(char_length("spelling") >= min_length)
        )
    )
    members_df = spellings_df.join(components_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    groups_df = members_df.groupBy("root").agg(
        expr("min(struct(-row_count, spelling)).spelling AS standard_spelling"),
        count("*").alias("group_size"),
    )
    return lookup_join(
        members_df, groups_df.filter("group_size > 1"), ["root"], "left"
    ).selectExpr(
        "spelling",
        "row_count",
        "coalesce(standard_spelling, spelling) AS standard_spelling",
        "coalesce(group_size, 1) AS group_size",
    )


def _build_single_edit_edges(spellings_df: DataFrame) -> DataFrame:
    """Build enough edges to connect all spellings at edit distance 1.

    Such spellings share a blocking key: the prefix and suffix around a gap of zero or one character.
    All spellings in a block are one edit apart, so each is linked only to the block's lowest node ID.
    A block has at most one spelling per character of the alphabet, which bounds the window partition size.
    """
    positions_df = spellings_df.withColumn(
        "place", explode(sequence(lit(0), 2 * char_length("spelling")))
    )
    splits_df = positions_df.selectExpr(
        "node",
        "left(spelling, int(place DIV 2)) AS before",
        "substr(spelling, int((place + 3) DIV 2)) AS after",
    )
    # Hash the blocking key to 128 bits so that shuffle size does not grow quadratically with spelling length.
    blocking_keys_df = splits_df.selectExpr(
        "node",
        "xxhash64(before, after) AS first",
        "xxhash64(0, after, before) AS second",
    )
    min_node = F.min("node").over(Window.partitionBy("first", "second"))
    return blocking_keys_df.select(col("node").alias("left"), min_node.alias("right"))
