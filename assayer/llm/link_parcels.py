"""Scored edges of a block-partitioned graph, packed into batches that are cheap to shuffle.

There are dozens of edges per node, and Spark's per-row overhead far exceeds the few bytes of an edge. All edges in an
Arrow batch that belong to one block are therefore packed into an edge batch: a row with ``block`` and one array per field.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assayer.llm.batches import to_list_array, configure_workers
from assayer.session import get_shuffle_partitions

EDGE_BATCH_SCHEMA = "block int, node array<bigint>, neighbour array<bigint>, score array<float>, is_new array<boolean>"


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values. The input must be sorted."""
    positions = np.arange(len(values))
    return positions - np.maximum.accumulate(positions * (values != np.roll(values, 1)))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run in a sorted, non-negative array, followed by the final end offset."""
    return np.append(np.flatnonzero(np.diff(values, prepend=-1)), len(values))


def top_k_indices_per_group(
    group_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in each group, breaking ties by lowest index.

    Complex numbers sort lexicographically, which allows a single sort that benefits from presorted group ids.
    """
    sort_keys = np.empty(len(group_ids), complex)
    sort_keys.real, sort_keys.imag = group_ids, -scores
    order = np.argsort(sort_keys, kind="stable")
    return order[positions_in_runs(group_ids[order]) < k]


class Edges(NamedTuple):
    """Directed edges from ``node`` to ``neighbour``, stored as parallel arrays."""

    node: np.ndarray
    neighbour: np.ndarray
    score: np.ndarray
    is_new: np.ndarray

    @classmethod
    def unpack(cls, edge_batches: pa.RecordBatch | pa.Table) -> Edges:
        return cls(
            *[np.asarray(pc.list_flatten(edge_batches[name])) for name in cls._fields]
        )

    def parcels(self, num_blocks: int) -> pa.RecordBatch:
        """Pack the edges into one edge batch per non-empty block, partitioning by ``node``."""
        sorted_edges = self.take(np.argsort(self.node % num_blocks, kind="stable"))
        block_ids = (sorted_edges.node % num_blocks).astype(np.int32)
        offsets = run_offsets(block_ids)
        fields = {
            name: to_list_array(values, offsets)
            for name, values in sorted_edges._asdict().items()
        }
        return pa.record_batch({"block": block_ids[offsets[:-1]], **fields})

    def take(self, indices: np.ndarray) -> Edges:
        return Edges(*[values[indices] for values in self])

    def plus(self, other: Edges) -> Edges:
        return Edges(*map(np.concatenate, zip(self, other, strict=True)))

    def turned(self) -> Edges:
        return self._replace(node=self.neighbour, neighbour=self.node)

    def best(self, k: int) -> Edges:
        """Return each node's top ``k`` distinct edges by score, in node order, breaking ties by lowest neighbour id.

        Deduplication keeps the highest score and prefers old edges on ties, so batches can be merged in any order.
        """
        edge_keys = (
            np.unique(self.node, return_inverse=True)[1]
            * (self.neighbour.max(initial=0) + 1)
            + self.neighbour
        )
        order = np.argsort(edge_keys)
        sorted_edges = self.take(order)
        offsets = run_offsets(edge_keys[order])
        max_scores = np.maximum.reduceat(sorted_edges.score, offsets[:-1])
        is_below_max = sorted_edges.score < max_scores.repeat(np.diff(offsets))
        is_new = np.logical_and.reduceat(
            sorted_edges.is_new | is_below_max, offsets[:-1]
        )
        deduplicated = sorted_edges.take(offsets[:-1])._replace(
            score=max_scores, is_new=is_new
        )
        return deduplicated.take(
            top_k_indices_per_group(deduplicated.node, max_scores, k)
        )


def repartition_by_block(
    df: DataFrame, num_blocks: int, block_col: str = "block"
) -> DataFrame:
    """Assign blocks to partitions round-robin, avoiding the skew and empty partitions of hash partitioning."""
    return df.repartitionById(
        min(num_blocks, get_shuffle_partitions(df.sparkSession)),
        col(block_col).cast("int"),
    )


def merge_top_edges(edge_batches: DataFrame, num_blocks: int, k: int) -> DataFrame:
    """Merge each block's edge batches into one, keeping the top ``k`` edges per node (see :meth:`Edges.best`).

    Batches are merged incrementally, so a high-degree node does not increase its block's memory usage.
    """

    def merge_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = map(Edges.unpack, batches)
        top_edges = next(chunks).best(k)
        for chunk in chunks:
            top_edges = top_edges.plus(chunk).best(k)
        yield top_edges.parcels(num_blocks)

    configure_workers(edge_batches.sparkSession)
    return (
        repartition_by_block(edge_batches, num_blocks)
        .groupBy("block")
        .applyInArrow(merge_block, EDGE_BATCH_SCHEMA)
    )
