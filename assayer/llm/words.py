"""Cache tokenisation per distinct word. Most words in a corpus are repeats, which tokenise identically."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa

from assayer.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    get_lengths,
    iter_slices,
)

MAX_CACHED_WORDS = 250_000
MAX_CACHED_WORD_BYTES = 64

_NEW_WORD_BYTES = 256 << 10
_MAX_WHITESPACE_CODE_POINT = 0x3000


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of words and each text's offsets into it. Concatenating the words restores the texts.

    Texts are only split before a space that follows a non-whitespace character.
    """
    data, text_offsets = flatten_bytes(texts)
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    is_start = np.zeros(len(data) + 1, bool)
    is_start[spaces] = ~_build_whitespace_suffix_table()[
        data[spaces - 2], data[spaces - 1]
    ]
    is_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_start)
    return to_binary_array(data, word_offsets).view(pa.string()), np.searchsorted(
        word_offsets, text_offsets
    )


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the UTF-8 byte pairs that can end a whitespace character."""
    table = np.zeros((256, 256), bool)
    for character in filter(
        str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
    ):
        *prefix, last_byte = character.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


class WordCache:
    """Caches ``compute`` results for the most frequent words. Eviction affects performance, never results."""

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        kind: pa.DataType,
        size: int = MAX_CACHED_WORDS,
    ):
        self._compute, self._size = compute, size
        self._words = pa.array([], pa.string())
        self._results = pa.array([], kind)
        self._uses = np.zeros(0, int)

    def sums(self, texts: pa.Array) -> pa.Int64Array:
        """Sum the per-word values for each text."""
        word_values, text_offsets = self._per_word(texts)
        return pa.array(
            np.diff(lengths_to_offsets(word_values.to_numpy())[text_offsets])
        )

    def concatenations(self, texts: pa.Array) -> pa.ListArray:
        """Concatenate the per-word lists for each text."""
        lists, text_offsets = self._per_word(texts)
        return to_list_array(lists.values, lists.offsets.to_numpy()[text_offsets])

    def _per_word(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words, text_offsets = split_words(texts)
        # Dictionary codes are assigned in order of first appearance, so cached words keep their codes.
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        codes = encoded.indices[n_cached:]
        misses = encoded.dictionary[n_cached:]
        computed = [
            self._compute(misses[rows].to_pylist())
            for rows in iter_slices(get_lengths(misses), _NEW_WORD_BYTES)
        ]
        results = pa.concat_arrays([self._results, *computed])

        counts = np.bincount(codes.to_numpy(), minlength=len(results))
        counts[:n_cached] += self._uses
        keep_idx = np.flatnonzero(
            get_lengths(encoded.dictionary) <= MAX_CACHED_WORD_BYTES
        )
        keep_idx = keep_idx[np.argsort(-counts[keep_idx], kind="stable")[: self._size]]
        self._words, self._results, self._uses = (
            encoded.dictionary.take(keep_idx),
            results.take(keep_idx),
            counts[keep_idx],
        )
        return results.take(codes), text_offsets
