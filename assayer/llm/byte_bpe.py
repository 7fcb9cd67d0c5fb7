"""Byte-level BPE encoding and decoding. Token ids match tiktoken's for the same ranks.

Pieces are bucketed by length into padded matrices, one piece per row. Each iteration merges the leftmost
lowest-rank pair in every row, shrinks the matrix by one column, and removes rows with no merges left.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, struct, unhex, when
from pyspark.sql.types import BinaryType

from assayer.llm.batches import (
    HASH_MULTIPLIER,
    apply_to_column,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    top_level_col,
    pack_ids,
    get_lengths,
    iter_slices,
    unpack_ids,
    sanitise_text,
    with_struct_fields,
)
from assayer.llm.words import WordCache

# Pre-tokenisation pattern for the GPT-2 family of vocabularies. A match never spans multiple words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum piece length per bucket. Matrix merging is quadratic in length, so longer pieces are merged with a heap.
BUCKET_LENGTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

# Sentinel for padding and for pairs that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max
_DECODE_BATCH_SIZE = 1 << 20


class _PairRanks:
    """A linear-probing hash table that maps a pair of adjacent token ids to the merged id, which is also its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = len(merges).bit_length() + 2
        self._keys, self._ranks = np.zeros(1 << self._bits, np.uint64), np.full(
            1 << self._bits, _NO_RANK, np.int32
        )
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self._ranks[slots] == _NO_RANK
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.uint64) << 32 | right.astype(np.uint64)
        return keys, (keys * HASH_MULTIPLIER >> (64 - self._bits)).view(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left, right)
        ranks = self._ranks[slots]
        probing = np.flatnonzero((ranks != _NO_RANK) & (self._keys[slots] != keys))
        while len(probing):
            slots[probing] = next_slots = (slots[probing] + 1) % len(self._keys)
            ranks[probing] = self._ranks[next_slots]
            probing = probing[
                (ranks[probing] != _NO_RANK) & (self._keys[next_slots] != keys[probing])
            ]
        return ranks


class BytePairCodec:
    """A BPE codec that encodes each ``pattern`` match independently. Special tokens are treated as ordinary text."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        tokens = {rank: token for token, rank in ranks.items()}
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._pair_ranks = _PairRanks(ranks)
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._memo = (
            WordCache(self._encode_each, pa.list_(pa.int32()))
            if pattern == SPLIT_PATTERN
            else None
        )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a ``.tiktoken`` file, in which each line contains a base64-encoded token and its rank."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._memo.concatenations(texts)
            if self._memo
            else self._encode_each(texts.to_pylist())
        )

    def encode_packed(self, texts: pa.Array) -> pa.BinaryArray:
        return pack_ids(self.encode(texts))

    def decode_packed(self, packed: pa.Array) -> pa.BinaryArray:
        return self.decode(unpack_ids(packed))

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode_packed(texts)
        decoded = [
            self.decode_packed(ids[rows])
            for rows in iter_slices(get_lengths(ids), _DECODE_BATCH_SIZE)
        ]
        return pa.StructArray.from_arrays(
            [ids, pa.concat_arrays(decoded)], ["ids", "decoded"]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if any id is out of vocabulary."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(get_lengths(ids))
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        data, token_offsets = flatten_bytes(tokens)
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        is_valid = np.diff(np.searchsorted(unknown_indices, offsets)) == 0
        return pc.if_else(is_valid, to_binary_array(data, token_offsets[offsets]), None)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        """Encode texts using one buffer slot per byte. Each piece fills its leading slots; unused slots are dropped."""
        matches = [self._pattern.findall(text, concurrent=False) for text in texts]
        pieces = pa.array(list(chain.from_iterable(matches)), pa.binary())
        data, offsets = flatten_bytes(pieces)
        id_buffer = np.full(len(data), _NO_RANK, np.int32)
        starts = offsets[:-1]
        lengths = np.diff(offsets)

        # A piece that is in the vocabulary is emitted as one token, even if merging would not produce it.
        id_buffer[starts] = (
            pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        )
        buckets = np.where(
            id_buffer[starts] == _NO_RANK, np.searchsorted(BUCKET_LENGTHS, lengths), -1
        )
        for bucket, length in enumerate(BUCKET_LENGTHS):
            columns = np.arange(length + 1)
            in_bucket = buckets == bucket
            is_filled = columns < lengths[in_bucket, None]
            byte_indices = (starts[in_bucket, None] + columns)[is_filled]
            matrix = np.full(is_filled.shape, _NO_RANK, np.int32)
            matrix[is_filled] = self._byte_ids[data[byte_indices]]
            id_buffer[byte_indices] = self._merge_rows(matrix)[is_filled]
        for piece_index in np.flatnonzero(buckets == len(BUCKET_LENGTHS)):
            ids = self._merge_long(pieces[piece_index].as_py())
            id_buffer[starts[piece_index] : starts[piece_index] + len(ids)] = ids

        used_slots = np.flatnonzero(id_buffer != _NO_RANK)
        return to_list_array(
            id_buffer[used_slots],
            np.searchsorted(
                used_slots, offsets[lengths_to_offsets(list(map(len, matches)))]
            ),
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to each row. The last column is padding and doubles as the first column's left neighbour."""
        result = np.full_like(ids, _NO_RANK)
        active_rows = np.arange(len(ids))
        ranks = self._pair_ranks(ids.ravel(), np.roll(ids.ravel(), -1)).reshape(
            ids.shape
        )
        while len(active_rows):
            width = ids.shape[1]
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = merged != _NO_RANK
            result[active_rows[~can_merge], :width] = ids[~can_merge]

            keep_mask = can_merge[:, None] & (
                np.arange(width) != merge_pos[:, None] + 1
            )
            active_rows = active_rows[can_merge]
            merge_pos = merge_pos[can_merge]
            merged = merged[can_merge]
            ids = ids[keep_mask].reshape(len(merge_pos), width - 1)
            ranks = ranks[keep_mask].reshape(len(merge_pos), width - 1)
            rows = np.arange(len(merge_pos))
            ids[rows, merge_pos] = merged
            ranks[rows, merge_pos] = self._pair_ranks(merged, ids[rows, merge_pos + 1])
            ranks[rows, merge_pos - 1] = self._pair_ranks(
                ids[rows, merge_pos - 1], merged
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply all merges to one long piece, using a linked list of tokens and a heap of ``rank * size + start``."""
        size = len(piece)
        ends = array("q", range(1, size + 1))
        previous = array("q", range(-1, size))

        def get_heap_key(start: int) -> int | None:
            has_next = start >= 0 and ends[start] < size
            rank = (
                self._ranks.get(piece[start : ends[ends[start]]]) if has_next else None
            )
            return None if rank is None else rank * size + start

        heap = sorted(key for key in map(get_heap_key, range(size)) if key is not None)
        while heap:
            min_key = heapq.heappop(heap)
            start = min_key % size
            if get_heap_key(start) == min_key:
                right_start = ends[start]
                ends[start], ends[right_start] = ends[right_start], size + 1
                previous[ends[start]] = start
                for key in get_heap_key(previous[start]), get_heap_key(start):
                    if key is not None:
                        heapq.heappush(heap, key)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(ends)
            if end <= size
        ]


def with_token_ids(
    df: DataFrame, codec: BytePairCodec, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Tokenise the text into an ``ids`` column, without a shuffle. Null or empty text produces no ids.

    With ``packed``, the ids are stored as binary (little-endian unsigned 32-bit integers) instead of an array.
    """
    encode, result_type = (
        (codec.encode_packed, "binary") if packed else (codec.encode, "array<int>")
    )
    ids = apply_to_column(df.sparkSession, encode, sanitise_text(text_col), result_type)
    return with_struct_fields(df, struct(ids.alias("ids")))


def with_decoded_bytes(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "ids"
) -> DataFrame:
    """Decode array or packed ids into ``decoded``, which is binary because a token may end mid-character.

    Empty or null input decodes to empty bytes. The result is null if any id is unknown, null or truncated.
    """
    values = top_level_col(ids_col)
    decode = codec.decode
    if isinstance(df.select(values).schema[0].dataType, BinaryType):
        invalid_id = unhex(lit("FFFFFFFF"))
        values = when(octet_length(values) % 4 != 0, invalid_id).otherwise(values)
        decode = codec.decode_packed
    decoded = apply_to_column(
        df.sparkSession, decode, values, "binary", _DECODE_BATCH_SIZE
    )
    return with_struct_fields(df, struct(decoded.alias("decoded")))


def with_round_trip(
    df: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add packed ``ids`` and ``decoded`` bytes in a single UDF, using one Python worker per task instead of two."""
    result = apply_to_column(
        df.sparkSession,
        codec.round_trip,
        sanitise_text(text_col),
        "ids binary, decoded binary",
    )
    return with_struct_fields(df, result)
