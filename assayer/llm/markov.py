"""Likelihood-ratio scoring of short texts with two character-level Markov models, one per class.

The models are variable-order: each character is predicted from the longest observed context, interpolated with shorter
contexts by Witten-Bell smoothing. N-gram counts are not pruned, so the count table grows with the training data. The
table is broadcast when it is small and joined otherwise; both strategies give the same ratios.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    log,
    md5,
    shiftright,
    sort_array,
    struct,
    try_divide,
    unhex,
    zeroifnull,
)

from assayer.llm.batches import (
    CACHE_SLICE_BYTES,
    apply_to_column,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    map_batches,
    get_lengths,
    iter_slices,
    sanitise_text,
    with_struct_fields,
)
from assayer.operators.lookups import Lookup, lookup_join
from assayer.session import pin

# Contexts have up to four characters. At nine bits each, an n-gram packs into a collision-free integer key.
MAX_NGRAM_LENGTH = 5

_SYMBOL_BITS = 9
_SYMBOLS = _END = 257
_COUNT_SLICE_BYTES = 1 << 20
_CLASSES = ("rejected", "accepted")


def iter_ngram_keys(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the keys of the n-grams ending at each UTF-8 byte and each end-of-text symbol.

    The end symbol also pads the start. The last symbol is in the lowest bits, so shifting it out gives the context key.
    """
    data, offsets = flatten_bytes(texts)
    ngrams = symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], _END)
    padding = 0
    yield symbols
    for _ in range(1, MAX_NGRAM_LENGTH):
        padding = padding << _SYMBOL_BITS | _END
        ngrams = (
            np.roll(np.where(symbols == _END, padding, ngrams), 1) << _SYMBOL_BITS
            | symbols
        )
        yield ngrams


class MarkovModel:
    """A next-character probability model backed by in-memory counts of n-grams of every length."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        order = np.argsort(ngrams)
        observed_idx = order[counts[order] > 0]
        self._grams = ngrams[observed_idx]
        self._counts = counts[observed_idx]
        self._contexts, self._variety = np.unique(
            self._grams >> _SYMBOL_BITS, return_counts=True
        )
        self._totals = np.diff(
            lengths_to_offsets(self._counts)[lengths_to_offsets(self._variety)]
        )

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        lengths = get_lengths(texts) + 1
        probabilities = np.full(lengths.sum(), 1 / _SYMBOLS)
        for ngrams in iter_ngram_keys(texts) if len(self._grams) else ():
            # Find the largest key <= the search key; index -1 wraps around to a key that cannot match.
            context_idx = (
                np.searchsorted(self._contexts, ngrams >> _SYMBOL_BITS, side="right")
                - 1
            )
            ngram_idx = np.searchsorted(self._grams, ngrams, side="right") - 1
            counts = self._counts[ngram_idx] * (self._grams[ngram_idx] == ngrams)
            num_successors = self._variety[context_idx]
            interpolated = (counts + num_successors * probabilities) / (
                self._totals[context_idx] + num_successors
            )
            probabilities = np.where(
                self._contexts[context_idx] == ngrams >> _SYMBOL_BITS,
                interpolated,
                probabilities,
            )
        return (
            np.add.reduceat(np.log(probabilities), lengths_to_offsets(lengths)[:-1])
            / lengths
        )


class MarkovPair:
    """Markov models of the accepted and rejected ``examples``, which need ``text`` and ``is_rejected`` columns."""

    def __init__(self, examples: DataFrame):
        self.counts = Lookup(_count_ngrams(examples), ["gram"])
        self._in_memory = None
        if self.counts.is_small():
            counts = self.counts.frame.toArrow()
            models = (
                MarkovModel(counts["gram"].to_numpy(), counts[name].to_numpy())
                for name in _CLASSES
            )
            self._in_memory = partial(_log_likelihood_ratios, *models)

    def with_log_ratio(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``log_ratio``, the per-character log-likelihood under the rejected model minus the accepted model.

        Null texts are treated as empty. A class with no examples uses a uniform distribution over characters.
        """
        if self._in_memory is None:
            return _with_log_ratio_via_join(df, sanitise_text(text), self.counts.frame)
        log_ratio = apply_to_column(
            df.sparkSession,
            self._in_memory,
            sanitise_text(text),
            "double",
            CACHE_SLICE_BYTES,
        )
        return with_struct_fields(df, struct(log_ratio.alias("log_ratio")))


def _log_likelihood_ratios(
    rejected: MarkovModel, accepted: MarkovModel, texts: pa.Array
) -> pa.DoubleArray:
    return pa.array(
        rejected.mean_log_likelihoods(texts) - accepted.mean_log_likelihoods(texts)
    )


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Count the occurrences of each ``gram``, of every length, in ``rejected`` and ``accepted`` texts."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for label in False, True:
            texts = batch["text"].filter(
                batch["is_rejected"].to_numpy(zero_copy_only=False) == label
            )
            for row_slice in iter_slices(get_lengths(texts), _COUNT_SLICE_BYTES):
                for ngrams in iter_ngram_keys(texts[row_slice]):
                    keys, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "gram": keys,
                            "rejected": counts * label,
                            "accepted": counts * (not label),
                        }
                    )

    return _sum_ngram_counts(
        map_batches(
            examples, count_batch, "gram bigint, rejected bigint, accepted bigint"
        )
    )


def _sum_ngram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("gram").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in _CLASSES]
    )


def _extract_longest_ngrams(texts: pa.Array) -> pa.ListArray:
    *_, longest_ngrams = iter_ngram_keys(texts)
    return to_list_array(longest_ngrams, lengths_to_offsets(get_lengths(texts) + 1))


def _with_log_ratio_via_join(
    df: DataFrame, text: Column, counts: DataFrame
) -> DataFrame:
    """Score each distinct text once. N-gram rows are keyed by digest to avoid copying a long text into each row."""
    distinct_texts = df.select(text.alias("text")).distinct()
    ngrams = apply_to_column(
        df.sparkSession,
        _extract_longest_ngrams,
        col("text"),
        "array<bigint>",
        CACHE_SLICE_BYTES,
    )
    ngrams_by_digest = pin(
        distinct_texts.select(unhex(md5("text")).alias("digest"), ngrams.alias("grams"))
    )
    exploded = ngrams_by_digest.select("digest", explode("grams").alias("longest"))
    scored = lookup_join(
        exploded,
        _compute_ngram_log_ratios(pin(exploded.select("longest").distinct()), counts),
        ["longest"],
    )
    log_ratios = Lookup(
        scored.groupBy("digest").agg(avg("log_ratio").alias("log_ratio")), ["digest"]
    )
    return log_ratios.join(df.drop("log_ratio"), "left", on=[unhex(md5(text))])


def _compute_ngram_log_ratios(query_ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the ``log_ratio`` of the last character's probabilities for each ``longest`` n-gram."""
    masks = [
        (1 << _SYMBOL_BITS * length) - 1 for length in range(1, MAX_NGRAM_LENGTH + 1)
    ]
    suffixes = query_ngrams.withColumn(
        "gram", explode(array(*map(col("longest").bitwiseAND, masks)))
    )
    # Each context has at most one row per symbol, which bounds the window partition size.
    context_window = Window.partitionBy(shiftright("gram", _SYMBOL_BITS))

    def build_class_stats(name: str) -> Column:
        total = F.sum(name).over(context_window)
        num_successors = count_if(col(name) > 0).over(context_window)
        return struct(
            col(name).alias("seen"),
            total.alias("total"),
            num_successors.alias("variety"),
        ).alias(name)

    def interpolate(lower_order_prob: Column, stats: Column) -> Column:
        return coalesce(
            try_divide(
                stats.seen + stats.variety * lower_order_prob,
                stats.total + stats.variety,
            ),
            lower_order_prob,
        )

    all_counts = _sum_ngram_counts(
        counts.unionByName(suffixes.select("gram"), allowMissingColumns=True)
    )
    suffix_stats = lookup_join(
        suffixes, all_counts.select("gram", *map(build_class_stats, _CLASSES)), ["gram"]
    )
    sorted_stats = suffix_stats.groupBy("longest").agg(
        sort_array(collect_list(struct("gram", *_CLASSES))).alias("steps")
    )
    rejected_prob, accepted_prob = (
        aggregate(col("steps")[name], lit(1 / _SYMBOLS), interpolate)
        for name in _CLASSES
    )
    return sorted_stats.select(
        "longest", log(rejected_prob / accepted_prob).alias("log_ratio")
    )
