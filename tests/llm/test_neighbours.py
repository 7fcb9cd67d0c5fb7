"""Tests for graph-based nearest neighbour search, using brute force as the reference."""

import numpy as np
import pytest

from assayer.llm import queries
from assayer.llm.link_parcels import EDGE_BATCH_SCHEMA, Edges, merge_top_edges
from assayer.llm.neighbour_graph import NeighbourGraph, _generate_candidate_edges
from assayer.llm.neighbour_search import (
    RecallTarget,
    measure_recall,
    find_nearest_neighbours,
)
from assayer.operators.frames import create_local_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.samples import with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_neighbours(vectors: dict[int, list[float]], query_ids, k: int):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        nearest = [
            index for index in np.lexsort((ids, -scores)) if ids[index] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[index]), float(scores[index]))
            for rank, index in enumerate(nearest, 1)
        )


def recall(actual, expected) -> float:
    expected_pairs = {(row[0], row[2]) for row in expected}
    return len(expected_pairs & {(row[0], row[2]) for row in actual}) / len(
        expected_pairs
    )


@pytest.mark.parametrize("count", [0, 1, 400])
def test_top_edges_are_independent_of_batching_and_packing(count):
    rng = np.random.default_rng(count)
    scores = rng.choice(np.array([-np.inf, -1, 0, 2], np.float32), count)
    edges = Edges(
        *rng.integers(9, size=(2, count)) << 34, scores, rng.random(count) < 0.5
    )

    edges_by_source: dict[int, dict[int, tuple]] = {}
    for edge in sorted(
        zip(*edges, strict=True), key=lambda edge: (edge[0], -edge[2], edge[1], edge[3])
    ):
        edges_by_source.setdefault(edge[0], {}).setdefault(edge[1], edge)
    expected = [
        edge
        for outgoing in edges_by_source.values()
        for edge in list(outgoing.values())[:3]
    ]

    first, second = (
        edges.take(indices) for indices in np.array_split(rng.permutation(count), 2)
    )
    merged_edges = Edges.unpack(first.best(3).parcels(5)).plus(second)
    assert (
        list(zip(*edges.best(3), strict=True))
        == list(zip(*merged_edges.best(3), strict=True))
        == expected
    )


def test_partitioned_edge_batches_are_not_reshuffled(spark):
    batches_df = create_local_dataframe(
        spark,
        [(0, [0], [1], [1.0], [True]), (1, [1], [0], [1.0], [True])],
        EDGE_BATCH_SCHEMA,
    )
    quantised_df = create_local_dataframe(
        spark,
        [(0, [1], 1.0), (1, [2], 1.0)],
        "member bigint, codes array<tinyint>, scale float",
    )
    plan = (
        merge_top_edges(_generate_candidate_edges(batches_df, quantised_df, 2, 1), 2, 1)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange hashpartitioning" not in plan


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = {
        0: [1, 0],
        1: [2, 5],
        2: [2, -5],
        3: [2, 5],
        4: [-1, 0],
        5: [3, 0],
        6: [2, 5],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *{**valid, 5: [3]}.items(),
        (1, [2, 5]),
        (4, [-2, 9]),
        (None, [9, 9]),
        *enumerate(invalid, 10),
    ]
    df = embeddings(spark, rows)
    assert_rows_equal(
        find_nearest_neighbours(NeighbourGraph.build(df), df, 20),
        brute_force_neighbours(valid, valid, 20),
    )


def test_sparse_graph_has_high_recall_on_clusters_with_many_duplicates(spark):
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(30, 12)).repeat(50, axis=0) + rng.normal(
        scale=0.6, size=(1500, 12)
    )
    vectors = dict(
        enumerate(
            rng.permutation(np.vstack([clustered, clustered[[0] * 700]])).tolist()
        )
    )
    df = embeddings(spark, vectors.items())
    graph = NeighbourGraph.build(df, degree=12, rounds=3, most_results=10)
    query_df = df.filter("vec_id < 100")
    neighbours_df = find_nearest_neighbours(
        graph, query_df, 10, beam_width=24, target=None
    )
    actual_recall = recall(
        neighbours_df.collect(), brute_force_neighbours(vectors, range(100), 10)
    )
    assert actual_recall >= 0.9
    assert measure_recall(graph, query_df, neighbours_df, 10) == pytest.approx(
        actual_recall
    )
    with pytest.raises(ValueError, match="at most 10"):
        find_nearest_neighbours(graph, query_df, 11)


def test_search_widens_beam_to_reach_target_recall_or_falls_back_to_exact(
    spark, caplog
):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(40, 16)).tolist()))
    df = embeddings(spark, vectors.items())
    sparse_graph = NeighbourGraph.build(df, degree=1, rounds=0)
    expected = list(brute_force_neighbours(vectors, vectors, 2))

    baseline_recall = recall(
        find_nearest_neighbours(
            sparse_graph, df, 2, beam_width=20, target=None
        ).collect(),
        expected,
    )
    assert baseline_recall < 0.95

    exact_df = find_nearest_neighbours(
        sparse_graph, df, 2, beam_width=20, target=RecallTarget(0.95, widest_beam=20)
    )
    assert_rows_equal(exact_df, expected)
    assert f"Recall is {baseline_recall:.3f}" in caplog.text

    wider_beam_df = find_nearest_neighbours(
        sparse_graph, df, 2, beam_width=20, target=RecallTarget(0.95)
    )
    assert recall(wider_beam_df.collect(), expected) >= 0.95


def test_nearest_embeddings_reaches_target_recall_with_exact_scores(spark, data_dir):
    vectors = dict(
        queries.read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = list(
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    )
    actual = queries.nearest_embeddings(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.9
    assert all(
        row.score
        == pytest.approx(np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12)
        for row in actual
    )
