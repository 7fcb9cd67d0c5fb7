"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: each slot holds one bit per language, so two reads and an AND test an n-gram against all
languages. Counting those bits gives each language's hit rate over a text's n-grams. Fuller filters produce more false
positives, so hit rates are corrected for the expected false positive rate before languages are compared.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from assayer.llm.batches import (
    CACHE_SLICE_BYTES,
    HASH_MULTIPLIER,
    apply_to_column,
    lengths_to_offsets,
    flatten_code_points,
    map_batches,
    top_level_col,
    lengths_to_parent_indices,
    get_lengths,
    iter_slices,
    translated,
    sanitise_text,
    with_struct_fields,
)
from assayer.llm.fitting import bounded_sample
from assayer.operators.lookups import lookup_join
from assayer.session import pin

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# Minimum frequency for an n-gram to enter a language's filter, relative to its highest frequency in any language.
# This excludes quotations and boilerplate written in other languages.
MIN_RELATIVE_FREQUENCY = 0.25

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_COUNT_SLICE_BYTES = 1 << 20


def _letter_code(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _grams(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash of the n-gram ending at each character, or 0 if there is none.

    N-grams are lowercased and stay within one word, including its leading and trailing word boundaries.
    """
    letters = translated(code_points, _letter_code, np.uint64)
    carry = (letters[:-1] != 0) * HASH_MULTIPLIER
    ngrams = unigrams = letters * HASH_MULTIPLIER
    yield unigrams
    for _ in range(1, MAX_NGRAM_LENGTH):
        prefixes, ngrams = ngrams, unigrams.copy()
        ngrams[1:] += prefixes[:-1] * carry
        yield ngrams


def _hash_to_slots(ngrams: np.ndarray, num_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the two Bloom filter slot indices for each n-gram. ``num_slots`` must be a power of two."""
    shift = 65 - num_slots.bit_length()
    return (ngrams >> shift).view(np.int64), (ngrams * HASH_MULTIPLIER >> shift).view(
        np.int64
    )


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters. ``masks`` has one column per slot; language ``n`` is bit ``n % 8`` of row ``n // 8``."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        label: str = "lang",
        text: str = "text",
        documents_per_language: int = 3_000,
        max_ngrams: int = 1_000_000,
        slot_bits: int = 19,
    ) -> LanguageBloomFilters:
        """Fit on a sample of at most ``documents_per_language`` distinct texts per non-null label.

        The filters have ``2 ** slot_bits`` slots and store the ``max_ngrams`` most frequent n-grams across all
        languages, so the model size is independent of the corpus. Labels whose texts have no letters are skipped.
        """
        labelled = documents.select(
            top_level_col(label).cast("string").alias("language"),
            sanitise_text(text).alias("text"),
        )
        sample = bounded_sample(
            labelled.filter("language IS NOT NULL"),
            documents_per_language,
            per="language",
        )
        top_ngrams = (
            _compute_ngram_frequencies(sample)
            .orderBy(desc("use"), "language", "gram")
            .limit(max_ngrams)
            .toArrow()
        )

        languages = sorted(top_ngrams["language"].unique().to_pylist())
        masks = np.zeros((len(languages) // 8 + 1, 1 << slot_bits), np.uint8)
        fp_rates = np.zeros(len(languages))
        for language_idx, language in enumerate(languages):
            ngrams = (
                top_ngrams["gram"]
                .filter(pc.equal(top_ngrams["language"], language))
                .to_numpy()
                .view(np.uint64)
            )
            filled_slots = np.union1d(*_hash_to_slots(ngrams, 1 << slot_bits))
            masks[language_idx // 8, filled_slots] |= 1 << language_idx % 8
            fp_rates[language_idx] = (len(filled_slots) / (1 << slot_bits)) ** 2
        if (fp_rates == 1).any():
            raise ValueError("A language fills its whole filter; use more slot_bits")
        return cls(tuple(languages), masks, fp_rates)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        code_points, lengths = flatten_code_points(texts)
        starts = lengths_to_offsets(lengths)[:-1]
        bin_offsets = 256 * lengths_to_parent_indices(lengths)
        totals = np.zeros(len(texts))
        histograms = np.zeros((len(self.masks), 256 * len(texts)))
        for ngrams in _grams(code_points):
            has_ngram, (first_slots, second_slots) = ngrams != 0, _hash_to_slots(
                ngrams, self.masks.shape[1]
            )
            totals += np.add.reduceat(has_ngram, starts, dtype=np.int32)
            for masks, histogram in zip(self.masks, histograms, strict=True):
                match_bits = (
                    masks.take(first_slots) & masks.take(second_slots)
                ) * has_ngram
                histogram += np.bincount(
                    bin_offsets + match_bits, minlength=len(histogram)
                )

        hits = np.hstack(histograms.reshape(len(self.masks), -1, 256) @ _BYTE_TO_BITS)[
            :, : len(self.languages)
        ]
        hit_rates = (hits / totals.clip(1)[:, None] - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        has_letter = np.logical_or.reduceat(
            translated(code_points, str.isalpha, bool), starts
        )
        scores = np.column_stack([np.where(has_letter, -np.inf, np.inf), hit_rates])
        labels = pa.array([UNDETERMINED, *self.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, hit_rates.max(axis=1, initial=0) * has_letter],
            ["lang_pred", "score"],
        )


def _compute_ngram_frequencies(sample: DataFrame) -> DataFrame:
    """Return each ``language`` and qualifying ``gram``, with the n-gram's frequency in that language as ``use``."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for row_slice in iter_slices(get_lengths(texts), _COUNT_SLICE_BYTES):
                for ngrams in _grams(flatten_code_points(texts[row_slice])[0]):
                    hashes, counts = np.unique(
                        ngrams[ngrams != 0].view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(hashes)),
                            "gram": hashes,
                            "times": counts,
                        }
                    )

    repartitioned = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism
    )
    partial_counts = map_batches(
        repartitioned, count_batch, "language string, gram bigint, times bigint"
    )
    ngram_counts = pin(
        partial_counts.groupBy("language", "gram").agg(F.sum("times").alias("times"))
    )
    totals = ngram_counts.groupBy("language").agg(F.sum("times").alias("total"))
    frequencies = lookup_join(ngram_counts, totals, ["language"]).selectExpr(
        "language", "gram", "times / total AS use"
    )
    with_max_frequency = frequencies.withColumn(
        "most", F.max("use").over(Window.partitionBy("gram"))
    )
    return with_max_frequency.filter(
        col("use") >= MIN_RELATIVE_FREQUENCY * col("most")
    ).drop("most")


def _predict_language(
    documents: DataFrame, filters: LanguageBloomFilters, text: str
) -> Column:
    schema = "lang_pred string, score double"
    return apply_to_column(
        documents.sparkSession,
        filters.predict,
        sanitise_text(text),
        schema,
        CACHE_SLICE_BYTES,
    )


def with_language(
    documents: DataFrame, filters: LanguageBloomFilters, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams found in that language, without a shuffle.

    Ties go to the language that sorts first. Null texts and texts without letters get ``und`` with a score of 0,
    as do all texts if the model has no languages.
    """
    return with_struct_fields(documents, _predict_language(documents, filters, text))


def filter_by_language(
    documents: DataFrame,
    filters: LanguageBloomFilters,
    languages: Collection[str] | None = None,
    min_score: float = 0.2,
    text: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, predicted as one of ``languages`` (default: all in the model) with at least ``min_score``.

    If the model has no languages and ``languages`` is not given, keep every row whose text contains a letter.
    """
    if languages is None and not filters.languages:
        return documents.filter(sanitise_text(text).rlike(r"\p{L}"))
    prediction = _predict_language(documents, filters, text)
    is_target_language = prediction["lang_pred"].isin(
        list(filters.languages if languages is None else languages)
    )
    return documents.filter(is_target_language & (prediction["score"] >= min_score))
