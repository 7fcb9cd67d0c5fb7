"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a given Hamming distance.

Each split partitions fingerprints into an inner and an outer region by distance from a vantage point (Yianilos, 1993).
By the triangle inequality, if two fingerprints are within ``radius`` of each other, their distances from the vantage
point differ by at most ``radius``. So only those within ``radius`` of the boundary need comparing across it.

Each fingerprint is assigned to one region (``residents``) and replicated to others where it may match (``visitors``).
The upper levels of the tree define the shards that Spark distributes, and each task builds the lower levels locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

LEAF_SIZE = 128

_VANTAGE_TRIALS = 4
_QUERY_BATCH_SIZE = 2048


def _hamming_distances(fingerprints: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((fingerprints ^ other).view(np.uint64)).view(np.int8)


@dataclass(frozen=True)
class Region:
    """Distinct fingerprints, as signed integers. Every pair found in a region includes at least one resident."""

    residents: np.ndarray
    visitors: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


@dataclass(frozen=True)
class Split:
    vantage: np.int64
    border: int

    @classmethod
    def choose(cls, fingerprints: np.ndarray) -> Split:
        """Choose a median split of two or more fingerprints, using the candidate with the highest distance variance."""
        candidates = fingerprints[:: -(-len(fingerprints) // _VANTAGE_TRIALS)]
        distances = _hamming_distances(fingerprints, candidates[:, None])
        best_idx = distances.var(axis=1).argmax()
        inner_counts = np.bincount(distances[best_idx]).cumsum()[:-1]
        return cls(
            candidates[best_idx],
            int(np.abs(2 * inner_counts - len(fingerprints)).argmin()),
        )

    def divide(self, region: Region, radius: int) -> tuple[Region, Region]:
        """Return the inner and outer regions. Residents are only replicated outward, to avoid duplicate pairs."""
        residents = region.residents
        visitors = region.visitors
        resident_margin, visitor_margin = (
            _hamming_distances(part, self.vantage) - self.border
            for part in (residents, visitors)
        )
        outer_visitors = np.concatenate(
            [
                visitors[visitor_margin > -radius],
                residents[(resident_margin <= 0) & (resident_margin > -radius)],
            ]
        )
        return Region(
            residents[resident_margin <= 0], visitors[visitor_margin <= radius]
        ), Region(residents[resident_margin > 0], outer_visitors)


class ShardTree:
    """The upper levels of a tree, fitted on a sample. The sample affects shard balance, not which pairs are found."""

    def __init__(self, sample: np.ndarray, depth: int):
        self._splits: dict[int, Split] = {}
        stack = [(1, Region(sample))]
        while stack:
            node, region = stack.pop()
            if node < 1 << depth and len(region.residents) > 1:
                self._splits[node] = Split.choose(region.residents)
                stack += enumerate(self._splits[node].divide(region, 0), start=2 * node)

    def deal(
        self, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[int, Region]]:
        """Partition the fingerprints, yielding the id and region of each shard that has residents or visitors."""
        stack = [(1, Region(fingerprints))]
        while stack:
            node, region = stack.pop()
            if not len(region.residents) + len(region.visitors):
                continue
            if node in self._splits:
                stack += enumerate(
                    self._splits[node].divide(region, radius), start=2 * node
                )
            else:
                yield node, region


def find_pairs_within_radius(
    region: Region, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the unique pairs within ``radius`` that include a resident, in bounded batches of left and right arrays."""
    stack = [region]
    while stack:
        region = stack.pop()
        residents = region.residents
        if len(residents) > LEAF_SIZE:
            stack += Split.choose(residents).divide(region, radius)
            continue
        queries = np.concatenate([residents, region.visitors])
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            is_match = (
                _hamming_distances(
                    residents[:, None], queries[start : start + _QUERY_BATCH_SIZE]
                )
                <= radius
            )
            left, right = np.unravel_index(np.flatnonzero(is_match), is_match.shape)
            is_upper_triangle = left < start + right
            yield residents[left[is_upper_triangle]], queries[
                start + right[is_upper_triangle]
            ]


def find_spanning_edges(region: Region, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the pairs within ``radius``: at most one edge per fingerprint, at any density."""
    fingerprints = np.union1d(region.residents, region.visitors)
    parents = np.arange(len(fingerprints))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(parents[nodes], nodes):
            parents[nodes] = parents[parents[nodes]]
            nodes = parents[nodes]
        return nodes

    for pairs in find_pairs_within_radius(region, radius):
        left, right = np.searchsorted(fingerprints, pairs)
        while len(left):
            left, right = find_roots(left), find_roots(right)
            left, right = left[left != right], right[left != right]
            parents[np.maximum(left, right)] = np.minimum(left, right)
    non_roots = np.flatnonzero(parents != np.arange(len(fingerprints)))
    return fingerprints[non_roots], fingerprints[find_roots(non_roots)]
