"""Batched approximate nearest neighbour search, using greedy beam search over a neighbour graph.

Each query keeps a beam of the best nodes seen so far. Every iteration joins the unexpanded nodes to their edges and
shuffles the query to the blocks that hold those neighbours for scoring. The graph and vectors stay distributed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from assayer.llm.batches import (
    to_list_array,
    map_batches,
    lengths_to_parent_indices,
    get_lengths,
)
from assayer.llm.fitting import bounded_sample
from assayer.llm.link_parcels import (
    top_k_indices_per_group,
    repartition_by_block,
    run_offsets,
)
from assayer.llm.neighbour_graph import (
    NeighbourGraph,
    to_matrix,
    resize_vector,
    select_valid_vectors,
)
from assayer.operators.lookups import Lookup
from assayer.session import pin

log = logging.getLogger(__name__)

# Takes a block's probes, its vectors, the number of blocks and a limit, and returns the top nodes for each probe.
_Scorer = Callable[[pa.RecordBatch, np.ndarray, int, int], pa.RecordBatch]

# Broadcast frontiers of up to this many rows (three numbers each) to avoid shuffling all edges in an iteration.
MAX_BROADCAST_FRONTIER_NODES = 300_000

_PAIR_BATCH_SIZE = 512


@dataclass(frozen=True)
class RecallTarget:
    """The target ``recall``, measured against brute-force search on a sample of at most ``queries`` queries.

    ``widest_beam`` is the maximum beam width. If recall is still below the target at that width, the search logs a
    warning and falls back to exact search, scoring every query against every block.
    """

    recall: float = 0.92
    queries: int = 200
    widest_beam: int = 3_200


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam_width: int = 100,
    exclude_self: bool = True,
    target: RecallTarget | None = RecallTarget(),
) -> DataFrame:
    """Return the approximate ``k`` nearest rows for each valid query, or all rows if there are fewer.

    Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the double-precision inner product).
    Ties go to the lower id, and ``exclude_self`` drops the row with the query's id. Each search starts from entry
    points spread over the graph, plus the node matching the query vector if there is one, and stops once all of its
    results have been expanded. Recall at a fixed beam width drops as the dataset grows, so all queries are retried
    with double the beam width and twice as many top nodes to expand until ``target`` is met.
    """
    query_vectors = _prepare_queries(graph, queries, k, id_col, vector_col)
    blocks = _pack_blocks(graph)
    width = max(beam_width, k + 1)
    expand_top_n = k + 1
    while True:
        results = _results(
            graph,
            _greedy_search(graph, query_vectors, blocks, width, expand_top_n),
            k,
            exclude_self,
        )
        if target is None or width >= graph.size:
            return results
        results = pin(results)
        recall = _compute_recall(
            graph,
            bounded_sample(query_vectors, target.queries),
            blocks,
            results,
            k,
            exclude_self,
        )
        log.info(
            "Recall is %.3f with a beam of %d nodes; the target is %.3f",
            recall,
            width,
            target.recall,
        )
        if recall >= target.recall:
            return results
        if width >= target.widest_beam:
            log.warning(
                "Recall is %.3f with the widest beam, so all blocks are scored; build a denser graph",
                recall,
            )
            return _exact_search(graph, query_vectors, blocks, k, exclude_self)
        width = min(2 * width, target.widest_beam)
        expand_top_n = 2 * expand_top_n


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
) -> float:
    """Return the fraction of the queries' true ``k`` nearest rows present in ``results``, or 1 if there are none.

    Every query is scored against every block, so pass a sample of the queries.
    """
    return _compute_recall(
        graph,
        _prepare_queries(graph, queries, k, id_col, vector_col),
        _pack_blocks(graph),
        results,
        k,
        exclude_self,
    )


def _greedy_search(
    graph: NeighbourGraph,
    queries: DataFrame,
    blocks: DataFrame,
    width: int,
    expand_top_n: int,
) -> DataFrame:
    """Return each query's beam of ``width`` nodes once its top ``expand_top_n`` nodes have all been expanded."""
    query_window = Window.partitionBy("query_id")
    probe_aggs = flatten(collect_list("neighbours")).alias("candidates"), F.max(
        "floor"
    ).alias("floor")
    state_cols = {
        "is_open": col("is_new")
        & F.max(col("is_new") & (col("rank") <= expand_top_n)).over(query_window),
        "floor": F.min("score").over(query_window),
    }

    scored = _scored(
        _split_probes_by_block(_build_entry_probes(graph, queries, width), graph),
        blocks,
        graph,
        _score_candidates,
        width,
    )
    # Low-ranked entry points only pad the beam: their neighbours are no better than random nodes.
    beam = _top_k_per_query(scored, "node", width).filter(col("rank") > expand_top_n)
    while True:
        beam = pin(_merge_beams(beam, scored, width).withColumns(state_cols))
        frontier = beam.filter("is_open").select("query_id", "node", "floor")
        frontier_size = frontier.count()
        if not frontier_size:
            return beam
        if frontier_size <= MAX_BROADCAST_FRONTIER_NODES:
            frontier = broadcast(frontier)
        probes = graph.links.join(frontier, "node").groupBy("query_id").agg(*probe_aggs)
        scored = _scored(
            _split_probes_by_block(probes.join(queries, "query_id"), graph),
            blocks,
            graph,
            _score_candidates,
            width,
        )


def _top_k_per_query(df: DataFrame, tiebreak_col: str, limit: int) -> DataFrame:
    """Return each query's top ``limit`` rows by ``score``, then lowest ``tiebreak_col``, with a 1-based ``rank``."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), tiebreak_col)
    )
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def _merge_beams(beam: DataFrame, scored: DataFrame, width: int) -> DataFrame:
    """Return each query's top distinct nodes from both inputs; ``is_new`` flags those not already in its beam."""
    old, new = (
        df.select("query_id", "node", "score", lit(df is scored).alias("new"))
        for df in (beam, scored)
    )
    merged = old.union(new).repartition("query_id").groupBy("query_id", "node")
    return _top_k_per_query(
        merged.agg(F.max("score").alias("score"), F.min("new").alias("is_new")),
        "node",
        width,
    )


def _exact_search(
    graph: NeighbourGraph,
    queries: DataFrame,
    blocks: DataFrame,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Return the exact nearest rows by scoring each query in every block. Each block emits only its top nodes."""
    block = explode(
        sequence(lit(0), lit(max(min(graph.blocks, graph.size) - 1, 0))).cast(
            "array<bigint>"
        )
    )
    probes = queries.withColumn("block", block).withColumn("floor", lit(-np.inf))
    nearest = _top_k_per_query(
        _scored(probes, blocks, graph, _score_block, k + 1), "node", k + 1
    )
    return _results(graph, nearest, k, exclude_self)


def _compute_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    blocks: DataFrame,
    results: DataFrame,
    k: int,
    exclude_self: bool,
) -> float:
    hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = _exact_search(graph, queries, blocks, k, exclude_self).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.select(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _prepare_queries(
    graph: NeighbourGraph, queries: DataFrame, k: int, id_col: str, vector_col: str
) -> DataFrame:
    if k > graph.most_results:
        raise ValueError(
            f"This graph was built for at most {graph.most_results} results"
        )
    valid = select_valid_vectors(queries, id_col, vector_col).filter(
        lit(graph.size > 0)
    )
    return pin(
        valid.select(
            col("id").alias("query_id"),
            resize_vector("vector", graph.dimensions).alias("vector"),
        )
    )


def _pack_blocks(graph: NeighbourGraph) -> DataFrame:
    """Return one row per block, with its nodes' vectors concatenated in node order as ``vector``."""
    sorted_vectors = sort_array(collect_list(struct("node", "vector")))["vector"]
    nodes = graph.nodes.withColumn("block", (col("node") % graph.blocks).cast("int"))
    return pin(
        repartition_by_block(nodes, graph.blocks)
        .groupBy("block")
        .agg(flatten(sorted_vectors).alias("vector"))
    )


def _build_entry_probes(
    graph: NeighbourGraph, queries: DataFrame, width: int
) -> DataFrame:
    """Build each query's initial probe, with enough distinct ``candidates`` to fill its beam."""
    size = max(graph.size, 1)
    vector_hash = xxhash64(col("vector").cast("array<double>"))
    count = min(width, size)
    offset = pmod(vector_hash, lit(size))
    positions = sequence(
        offset, offset + (count - 1) * (size // count), lit(size // count)
    )
    joined = Lookup(
        graph.nodes.select(vector_hash.alias("content"), "node"), ["content"]
    ).join(queries, "left", on=[vector_hash])
    entry_points = array_compact(
        array_append(transform(positions, lambda pos: pos % size), col("node"))
    )
    return joined.select(
        "query_id",
        "vector",
        entry_points.alias("candidates"),
        lit(-np.inf).alias("floor"),
    )


def _split_probes_by_block(probes: DataFrame, graph: NeighbourGraph) -> DataFrame:
    """Deduplicate each probe's candidates and emit one probe per ``block`` that contains any of them."""
    num_blocks = graph.blocks
    block_size = graph.size // graph.blocks + 1

    def split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        positions, block_ids = np.divmod(
            batch["candidates"].flatten().to_numpy(), num_blocks
        )
        keys = np.sort(
            (
                lengths_to_parent_indices(get_lengths(batch["candidates"])) * num_blocks
                + block_ids
            )
            * block_size
            + positions
        )
        group_keys, positions = np.divmod(
            keys[np.diff(keys, prepend=-1) != 0], block_size
        )
        offsets = run_offsets(group_keys)
        candidates = to_list_array(
            positions * num_blocks + group_keys % num_blocks, offsets
        )
        probe_idx, target_blocks = np.divmod(group_keys[offsets[:-1]], num_blocks)
        block_probes = batch.select(["query_id", "vector", "floor"]).take(probe_idx)
        return [
            block_probes.append_column("block", pa.array(target_blocks)).append_column(
                "candidates", candidates
            )
        ]

    schema = f"{_to_schema_ddl(probes, 'query_id', 'vector', 'floor')}, block bigint, candidates array<bigint>"
    return map_batches(probes, split_batch, schema)


def _scored(
    probes: DataFrame,
    blocks: DataFrame,
    graph: NeighbourGraph,
    scorer: _Scorer,
    limit: int,
) -> DataFrame:
    """Return ``query_id``, ``node`` and ``score`` for each probe's top ``limit`` nodes according to ``scorer``.

    Each block's vectors sort before its probes, which are then streamed, so a hot block needs no extra memory.
    """
    num_blocks = graph.blocks
    dimensions = graph.dimensions

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = None
        for batch in batches:
            is_probe = batch["floor"].is_valid().to_numpy(zero_copy_only=False)
            for start, end in pairwise(
                np.union1d([0, len(batch)], np.flatnonzero(~is_probe))
            ):
                if not is_probe[start]:
                    matrix = (
                        batch["vector"][start]
                        .values.to_numpy()
                        .astype(float)
                        .reshape(-1, dimensions)
                    )
                    start += 1
                if start < end:
                    yield scorer(batch[start:end], matrix, num_blocks, limit)

    combined = probes.unionByName(blocks, allowMissingColumns=True)
    ordered = repartition_by_block(combined, num_blocks).sortWithinPartitions(
        "block", col("floor").isNotNull()
    )
    return ordered.mapInArrow(
        score_partition,
        f"{_to_schema_ddl(probes, 'query_id')}, node bigint, score double",
    )


def _score_block(
    probes: pa.RecordBatch, matrix: np.ndarray, blocks: int, limit: int
) -> pa.RecordBatch:
    """Score every node in the block and return the top ``limit`` per probe."""
    positions, scores = [], []
    for vector in to_matrix(probes["vector"]).astype(float):
        products = np.einsum("ij,j->i", matrix, vector)
        positions.append(np.argsort(-products, kind="stable")[:limit].copy())
        scores.append(products[positions[-1]])
    query_ids = probes["query_id"].take(
        lengths_to_parent_indices(list(map(len, positions)))
    )
    nodes = np.concatenate(positions) * blocks + probes["block"][0].as_py()
    return pa.record_batch(
        {"query_id": query_ids, "node": nodes, "score": np.concatenate(scores)}
    )


def _score_candidates(
    probes: pa.RecordBatch, matrix: np.ndarray, blocks: int, limit: int
) -> pa.RecordBatch:
    """Score each probe's ``candidates`` and return the top ``limit`` that score at least its ``floor``."""
    nodes = probes["candidates"].flatten().to_numpy()
    probe_idx = lengths_to_parent_indices(get_lengths(probes["candidates"]))
    vectors = to_matrix(probes["vector"]).astype(float)
    positions = nodes // blocks
    scores = np.empty(len(nodes))
    for start in range(0, len(nodes), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        scores[chunk] = np.einsum(
            "ij,ij->i",
            matrix.take(positions[chunk], axis=0),
            vectors.take(probe_idx[chunk], axis=0),
        )
    eligible_idx = np.flatnonzero(scores >= probes["floor"].to_numpy()[probe_idx])
    top_idx = eligible_idx[
        top_k_indices_per_group(probe_idx[eligible_idx], scores[eligible_idx], limit)
    ]
    query_ids = probes["query_id"].take(probe_idx[top_idx])
    return pa.record_batch(
        {"query_id": query_ids, "node": nodes[top_idx], "score": scores[top_idx]}
    )


def _to_schema_ddl(df: DataFrame, *names: str) -> str:
    return ", ".join(
        f"{name} {df.schema[name].dataType.simpleString()}" for name in names
    )


def _results(
    graph: NeighbourGraph, beam: DataFrame, k: int, exclude_self: bool
) -> DataFrame:
    """Map the top nodes to the top ``k`` rows. One extra node is read, as one may hold only the query's own row."""
    top_nodes = beam.filter(col("rank") <= k + 1).join(graph.nodes, "node")
    exploded = top_nodes.select("query_id", explode("ids").alias("vec_id"), "score")
    neighbours = exploded.filter("vec_id != query_id") if exclude_self else exploded
    return _top_k_per_query(neighbours, "vec_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )
