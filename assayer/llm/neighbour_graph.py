"""An approximate nearest-neighbour graph for inner-product similarity, built by NN-descent (Dong et al., 2011).

A neighbour's neighbour is likely to be a neighbour. Starting from random edges, each round joins every node with its
neighbours' vectors, scores those neighbours pairwise (the local join), and keeps the top edges for each node.

Nodes are partitioned into blocks of bounded size. A vector is shuffled to a block once, however many nodes there
reference it, and reverse edges per node are capped, so high-degree nodes do not cause skew. Edges need only
approximate scores, so vectors are quantised to one byte per component; searches score the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    array_repeat,
    array_size,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    get,
    greatest,
    lit,
    pmod,
    rint,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from assayer.llm.batches import to_list_array, map_batches, top_level_col
from assayer.llm.link_parcels import (
    EDGE_BATCH_SCHEMA,
    Edges,
    merge_top_edges,
    repartition_by_block,
    positions_in_runs,
    run_offsets,
)
from assayer.operators.ordering import with_running_totals
from assayer.session import pin

# Maximum nodes per block. Blocks are made smaller if their neighbours' vectors could exceed BLOCK_BYTES.
BLOCK_NODES = 4096
BLOCK_BYTES = 64 << 20

# NN-descent stops early once the fraction of new edges falls to this threshold.
CONVERGENCE_THRESHOLD = 0.01

_MAX_QUANTISED_VALUE = 127
_PIVOT_BATCH_SIZE = 16


def select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return the ``id`` and ``vector`` of each valid row.

    Null ids are dropped, as are vectors that are null, empty, all zero, or have a null or non-finite component.
    Duplicate ids keep the vector that sorts last. Floats stay floats; other numeric types are cast to double.
    """
    values = top_level_col(vector)
    if df.select(values).schema[0].dataType.elementType != FloatType():
        values = values.cast("array<double>")
    is_finite = forall(values, lambda value: F.abs(value) < float("inf"))
    valid_rows = df.filter(
        top_level_col(key).isNotNull()
        & is_finite
        & exists(values, lambda value: value != 0)
    )
    return valid_rows.groupBy(top_level_col(key).alias("id")).agg(
        F.max(values).alias("vector")
    )


def resize_vector(vector: str, dimensions: int) -> Column:
    """Truncate or zero-pad a vector to length ``dimensions``."""
    return F.slice(
        concat(vector, array_repeat(get(vector, 0) - get(vector, 0), dimensions)),
        1,
        dimensions,
    )


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour graph with one ``node`` per distinct vector, numbered from 0 in order of smallest id.

    ``nodes`` holds each node's ``vector`` and smallest ``ids``, as many as a search for ``most_results`` could return.
    ``links`` holds its incoming and outgoing ``neighbours``. Each node belongs to block ``node % blocks``.
    """

    nodes: DataFrame
    links: DataFrame
    size: int
    dimensions: int
    blocks: int
    most_results: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        degree: int = 40,
        rounds: int = 3,
        most_results: int = 100,
    ) -> NeighbourGraph:
        """Index the output of :func:`select_valid_vectors`, zero-padding vectors to the length of the longest.

        Increasing ``degree`` or ``rounds`` improves recall, which is needed for larger datasets. The result is
        independent of row order and partitioning.
        """
        nodes = pin(
            _assign_node_ids(
                select_valid_vectors(vectors, key, vector), most_results + 1
            )
        )
        max_length = zeroifnull(F.max(array_size("vector")))
        num_nodes, dimensions, global_max_abs = nodes.select(
            count("*"), max_length, F.max(_max_abs_component())
        ).first()
        nodes = nodes.withColumn("vector", resize_vector("vector", dimensions))
        num_blocks = max(
            num_nodes // BLOCK_NODES + 1,
            2 * degree * num_nodes * dimensions // BLOCK_BYTES + 1,
            vectors.sparkSession.sparkContext.defaultParallelism,
        )

        edges = pin(_init_random_edges(nodes, num_nodes, num_blocks, degree))
        quantised = pin(_quantise_nodes(nodes, global_max_abs))
        num_new_edges = zeroifnull(F.sum(array_size(array_remove("is_new", False))))
        for _ in range(rounds):
            candidate_edges = _generate_candidate_edges(
                pin(_build_bidirectional_neighbourhoods(edges, num_blocks, degree)),
                quantised,
                num_blocks,
                degree,
            )
            old_edges = edges.withColumn(
                "is_new", array_repeat(lit(False), array_size("is_new"))
            )
            edges = pin(
                merge_top_edges(old_edges.union(candidate_edges), num_blocks, degree)
            )
            if (
                edges.select(num_new_edges).first()[0]
                <= CONVERGENCE_THRESHOLD * num_nodes * degree
            ):
                break
        adjacency_lists = _unpack_neighbourhoods(
            _build_bidirectional_neighbourhoods(edges, num_blocks, degree)
        )
        return cls(
            nodes, pin(adjacency_lists), num_nodes, dimensions, num_blocks, most_results
        )


def _assign_node_ids(valid_vectors: DataFrame, ids_per_node: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    by_vector = (
        valid_vectors.withColumn("copy", row_number)
        .filter(col("copy") <= ids_per_node)
        .groupBy("vector")
    )
    distinct_vectors = by_vector.agg(
        F.min("id").alias("least"),
        collect_list("id").alias("ids"),
        lit(1).alias("nodes"),
    )
    return with_running_totals(distinct_vectors, [], ["least"], ["nodes"]).selectExpr(
        "nodes_upto - 1 AS node", "vector", "ids"
    )


def _max_abs_component() -> Column:
    """Return the maximum absolute value of a vector's components."""
    return greatest(array_max("vector"), -array_min("vector")).cast("double")


def _quantise_nodes(nodes: DataFrame, global_max_abs: float | None) -> DataFrame:
    """Quantise each node (``member``) to int8. ``codes * scale`` approximates its vector up to a global factor."""
    max_abs = col("peak")
    codes = transform(
        "vector",
        lambda value: rint(value / max_abs * _MAX_QUANTISED_VALUE).cast("tinyint"),
    ).alias("codes")
    scale = (max_abs / global_max_abs).cast("float").alias("scale")
    return nodes.withColumn("peak", _max_abs_component()).select(
        col("node").alias("member"), codes, scale
    )


def _init_random_edges(
    nodes: DataFrame, num_nodes: int, num_blocks: int, degree: int
) -> DataFrame:
    """Generate batches of random edges with a score of ``-inf``, so that any scored edge outranks them."""

    def pack_edges(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        default_fields = np.full(len(batch), -np.inf, np.float32), np.ones(
            len(batch), bool
        )
        return [
            Edges(
                batch["node"].to_numpy(), batch["neighbour"].to_numpy(), *default_fields
            ).parcels(num_blocks)
        ]

    draws = nodes.select("node", explode(sequence(lit(1), lit(degree))).alias("draw"))
    neighbour = pmod(xxhash64("node", "draw"), lit(max(num_nodes, 1))).alias(
        "neighbour"
    )
    return map_batches(
        draws.select("node", neighbour).filter("node != neighbour"),
        pack_edges,
        EDGE_BATCH_SCHEMA,
    )


def _build_bidirectional_neighbourhoods(
    edges: DataFrame, num_blocks: int, degree: int
) -> DataFrame:
    """Return the top ``2 * degree`` of each node's combined outgoing and incoming edges."""

    def reverse_edges(edge_batches: pa.RecordBatch) -> list[pa.RecordBatch]:
        return [
            Edges.unpack(edge_batches).turned().best(2 * degree).parcels(num_blocks)
        ]

    return merge_top_edges(
        edges.union(map_batches(edges, reverse_edges, EDGE_BATCH_SCHEMA)),
        num_blocks,
        2 * degree,
    )


def _unpack_neighbourhoods(neighbourhoods: DataFrame) -> DataFrame:
    def to_adjacency_lists(edge_batches: pa.RecordBatch) -> list[pa.RecordBatch]:
        edges = Edges.unpack(edge_batches)
        offsets = run_offsets(edges.node)
        return [
            pa.record_batch(
                {
                    "node": edges.node[offsets[:-1]],
                    "neighbours": to_list_array(edges.neighbour, offsets),
                }
            )
        ]

    return map_batches(
        neighbourhoods, to_adjacency_lists, "node bigint, neighbours array<bigint>"
    )


def _generate_candidate_edges(
    neighbourhoods: DataFrame, quantised: DataFrame, num_blocks: int, degree: int
) -> DataFrame:
    """Generate batches of scored candidate edges between nodes that are neighbours of the same node."""

    def run_local_join(edge_batches: pa.Table, vectors: pa.Table) -> pa.Table:
        return pa.table(
            _find_best_local_edges(Edges.unpack(edge_batches), vectors)
            .best(degree)
            .parcels(num_blocks)
        )

    block_neighbours = neighbourhoods.selectExpr(
        "block AS destination", "explode(array_distinct(neighbour)) AS member"
    )
    vectors = repartition_by_block(
        block_neighbours.join(quantised, "member"), num_blocks, "destination"
    ).groupBy("destination")
    cogrouped = (
        repartition_by_block(neighbourhoods, num_blocks)
        .groupBy("block")
        .cogroup(vectors)
    )
    return cogrouped.applyInArrow(run_local_join, EDGE_BATCH_SCHEMA)


def _find_best_local_edges(edges: Edges, vectors: pa.Table) -> Edges:
    """Find each member's best match within each neighbourhood of a block, skipping pairs already compared there."""
    vectors = vectors.sort_by("member")
    node_ids = vectors["member"].to_numpy()
    scales = vectors["scale"].to_numpy()
    codes = to_matrix(vectors["codes"].combine_chunks())

    # Build one padded row per neighbourhood, holding its members' row indices into the codes matrix.
    columns = positions_in_runs(edges.node)
    rows = np.cumsum(columns == 0) - 1
    member_idx = np.full((rows[-1] + 1, columns.max() + 1), -1)
    is_old = np.ones(member_idx.shape, bool)
    member_idx[rows, columns], is_old[rows, columns] = (
        np.searchsorted(node_ids, edges.neighbour),
        ~edges.is_new,
    )

    dst_idx = np.empty_like(member_idx)
    scores = np.empty(member_idx.shape, np.float32)
    is_self_pair = np.eye(member_idx.shape[1], dtype=bool)
    for start in range(0, len(member_idx), _PIVOT_BATCH_SIZE):
        batch_slice = slice(start, start + _PIVOT_BATCH_SIZE)
        batch_members = member_idx[batch_slice]
        batch_is_old = is_old[batch_slice]
        batch_codes = codes[batch_members].astype(np.float32)
        products = (
            batch_codes
            @ batch_codes.transpose(0, 2, 1).copy()
            * scales[batch_members][:, None]
        )
        np.putmask(
            products,
            is_self_pair
            | (batch_members < 0)[:, None]
            | batch_is_old[:, :, None] & batch_is_old[:, None],
            -np.inf,
        )
        best_columns = products.argmax(axis=2)
        dst_idx[batch_slice] = np.take_along_axis(batch_members, best_columns, axis=1)
        scores[batch_slice] = np.take_along_axis(
            products, best_columns[:, :, None], axis=2
        )[:, :, 0]

    is_candidate = (member_idx >= 0) & (scores > -np.inf)
    src_idx = member_idx[is_candidate]
    dst_idx = dst_idx[is_candidate]
    return Edges(
        node_ids[src_idx],
        node_ids[dst_idx],
        scores[is_candidate] * scales[src_idx],
        np.ones(len(src_idx), bool),
    )
