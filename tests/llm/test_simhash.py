"""Tests comparing SimHash fingerprints with a reference implementation, and vantage-point tree search with brute force."""

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from assayer.llm import queries
from assayer.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from assayer.llm.vantage_trees import (
    Region,
    ShardTree,
    find_pairs_within_radius,
    find_spanning_edges,
)
from tests.comparison import assert_rows_equal
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_prose, words


def fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_adjacency_matrix(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    return (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )


def label_connected_components(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    adjacency = hamming_adjacency_matrix(fingerprints, radius)
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def make_clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate random fingerprints, chains that differ by a few bits per step, and one dense cluster."""
    rng = np.random.default_rng(seed)
    base_hashes = rng.integers(-(1 << 63), 1 << 63, 600)
    flip_masks = np.bitwise_or.reduce(1 << rng.integers(0, 64, (2, 200, 6)))
    chains = base_hashes[:200, None] ^ np.bitwise_xor.accumulate(flip_masks, axis=1)
    return np.unique(
        np.concatenate(
            [
                base_hashes,
                chains.ravel(),
                base_hashes[0] ^ rng.integers(0, 1 << 11, 900),
            ]
        )
    )


@pytest.mark.parametrize(("radius", "depth"), [(0, 2), (1, 0), (2, 3), (3, 5), (7, 4)])
def test_each_pair_within_radius_is_found_in_exactly_one_shard(radius, depth):
    fingerprints = make_clustered_fingerprints(radius)
    shards = ShardTree(fingerprints[::9], depth).deal(fingerprints, radius)
    pairs = [
        sorted(pair)
        for _, shard in shards
        for batch in find_pairs_within_radius(shard, radius)
        for pair in zip(*batch)
    ]
    assert (
        sorted(pairs)
        == fingerprints[
            np.argwhere(np.triu(hamming_adjacency_matrix(fingerprints, radius), 1))
        ].tolist()
    )


def test_dense_cluster_yields_one_edge_per_non_root_fingerprint():
    fingerprints = make_clustered_fingerprints(0)
    roots = fingerprints[label_connected_components(fingerprints, 2)]
    assert np.array_equal(
        find_spanning_edges(Region(fingerprints), 2),
        (fingerprints[roots != fingerprints], roots[roots != fingerprints]),
    )


def test_groups_of_edge_case_and_overlapping_texts_match_brute_force_across_shards(
    spark, as_if_large
):
    overlapping_texts = [
        " ".join(words(500, seed)[start : start + 400])
        for seed in range(4)
        for start in range(60)
    ]
    texts = [*overlapping_texts, *EDGE_CASE_TEXTS, *[make_prose(30, "copied")] * 120]
    fingerprints = np.array(list(map(fingerprint, texts)), np.uint64).view(np.int64)
    expected = zip(
        range(len(texts)),
        fingerprints.tolist(),
        label_connected_components(fingerprints, 2).tolist(),
    )
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, texts), SimHash(shard_size=16)),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    first, second, third = (make_prose(50, seed) for seed in range(3))
    documents_df = documents(
        spark,
        [first, first.upper(), second, second, None, " ", third],
        [2, 1, 3, 3, 4, 5, None],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, first.upper()), (3, second), (4, None), (None, third)],
    )


def test_corpus_near_duplicate_groups_match_brute_force(spark, data_dir):
    ids, texts = zip(
        *sorted(
            queries.read_table(spark, data_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    fingerprints = np.array(list(map(fingerprint, texts)), np.uint64)
    expected = [
        (doc_id, f"{simhash:016x}", ids[label])
        for doc_id, simhash, label in zip(
            ids, fingerprints, label_connected_components(fingerprints, 2)
        )
    ]
    assert_rows_equal(queries.near_duplicates(spark, data_dir), expected)
