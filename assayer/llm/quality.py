"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented by its set of word and word-shape n-grams, weighted by their log-likelihood ratio between good
and bad texts. A linear model with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from assayer.llm.batches import (
    CACHE_SLICE_BYTES,
    HASH_MULTIPLIER,
    apply_to_column,
    to_list_array,
    lengths_to_offsets,
    flatten_code_points,
    top_level_col,
    lengths_to_parent_indices,
    get_lengths,
    translated,
    sanitise_text,
    with_struct_fields,
)
from assayer.llm.fitting import PlattCalibration, bounded_sample
from assayer.operators.lookups import lookup_join

FEATURE_BITS = 20
MAX_WORD_NGRAM_LENGTH = 2
MAX_SHAPE_NGRAM_LENGTH = 3

# Ignore features found in fewer training texts than this, as their ratios would just memorise the labels.
MIN_DOC_FREQUENCY = 3

# Additive smoothing for a feature's per-class document rate, applied before taking the ratio.
RATE_SMOOTHING = 0.02

CALIBRATION_FOLDS = 3
MAX_EPOCHS = 50
GRADIENT_TOLERANCE = 0.05

_SPACE = 0
_SMALL = 1
_CAPITAL = 2
_DIGIT = 4
_SIGN = 8


def _char_class(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _SMALL
    return _SPACE if character.isspace() else _DIGIT if character.isdigit() else _SIGN


def gram_features(texts: pa.Array) -> pa.ListArray:
    """Return the sorted, distinct feature indices of each text's hashed n-grams."""
    code_points, lengths = flatten_code_points(texts)
    classes = translated(code_points, _char_class, np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(classes != _SPACE, prepend=False)).reshape(-1, 2).T
    )
    text_idx = lengths_to_parent_indices(
        np.diff(np.searchsorted(starts, lengths_to_offsets(lengths)))
    ).view(np.uint64)
    has_prev = np.diff(text_idx, prepend=np.uint64(len(texts))) == 0

    # Polynomial hashes: divide each word's sum by the multiplier's power at its start, so position does not matter.
    powers = np.cumprod(np.full(len(code_points), HASH_MULTIPLIER))
    scale = np.uint64(pow(int(HASH_MULTIPLIER), -len(code_points), 1 << 64))
    words = (
        np.add.reduceat(
            code_points.view(np.uint64) * (classes != _SPACE) * powers, starts
        )
        * powers[::-1][starts]
        * scale
    )
    words ^= words >> 32

    # A word's shape encodes its character classes, how it starts and ends, and whether it repeats the previous word.
    shapes = np.bitwise_or.reduceat(classes, starts).astype(
        np.uint64
    ) << 1 | has_prev & (words == np.roll(words, 1))
    for idx in starts, ends - 1:
        shapes = shapes << 21 | np.where(
            classes[idx] == _SIGN, code_points[idx], classes[idx]
        ).view(np.uint64)

    key_arrays = []
    for tokens, max_n in (words, MAX_WORD_NGRAM_LENGTH), (
        shapes,
        MAX_SHAPE_NGRAM_LENGTH,
    ):
        ngrams = np.zeros_like(tokens)
        for _ in range(max_n):
            ngrams = (np.roll(ngrams, 1) * has_prev + tokens) * HASH_MULTIPLIER
            key_arrays.append(text_idx << FEATURE_BITS | ngrams >> (64 - FEATURE_BITS))
    keys = np.sort(np.concatenate(key_arrays).view(np.int64))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return to_list_array((keys & (1 << FEATURE_BITS) - 1).astype(np.int32), offsets)


@dataclass(frozen=True)
class _LinearSVM:
    """A linear SVM that represents each text as the L2-normalised vector of its features' ``ratios``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, texts: list[np.ndarray], is_good: np.ndarray, cost: float
    ) -> _LinearSVM:
        counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
        for features, label in zip(texts, is_good.astype(int), strict=True):
            counts[label][features] += 1
        bad_rates, good_rates = (
            counts / np.bincount(is_good, minlength=2).clip(1)[:, None] + RATE_SMOOTHING
        )
        ratios = (
            np.log(good_rates / bad_rates) * (counts.sum(axis=0) >= MIN_DOC_FREQUENCY)
        ).astype(np.float32)
        return cls(
            ratios,
            *_dual_coordinate_descent(
                texts, np.where(is_good, 1, -1).tolist(), ratios, cost
            ),
        )

    def margins(self, features: pa.ListArray) -> np.ndarray:
        feature_idx = features.flatten().to_numpy()
        text_idx = lengths_to_parent_indices(get_lengths(features))
        values = self.ratios[feature_idx]
        norms = np.sqrt(np.bincount(text_idx, values**2, len(features)))
        return (
            np.bincount(text_idx, values * self.weights[feature_idx], len(features))
            / norms.clip(1e-12)
            + self.bias
        )


def _dual_coordinate_descent(
    texts: list[np.ndarray], labels: list[int], ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the hinge loss.

    Uses shrinking: texts well beyond the margin leave the active set until the rest converge, then are rechecked.
    """
    weights = np.zeros_like(ratios)
    bias = 0.0
    duals = [0.0] * len(texts)
    all_indices = list(range(len(texts)))
    active = all_indices
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            features = texts[i].astype(np.intp)
            values = ratios[features]
            norm = float(values @ values) ** 0.5
            gradient = (
                labels[i] * (float(weights[features] @ values) / (norm or 1) + bias) - 1
            )
            if duals[i] > 0 or gradient < GRADIENT_TOLERANCE:
                next_active.append(i)
            dual = min(max(duals[i] - gradient / (2 if norm else 1), 0), cost)
            if dual != duals[i]:
                step = labels[i] * (dual - duals[i])
                weights[features] += step / (norm or 1) * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient <= GRADIENT_TOLERANCE and active is all_indices:
            break
        active = next_active if max_gradient > GRADIENT_TOLERANCE else all_indices
    return weights, bias


def _train(sample: pa.Table, cost: float) -> pa.Table:
    """Fit the SVM, calibrate it on out-of-fold margins, and return the parameters as a single row."""
    sample = sample.sort_by("order").combine_chunks()
    features = sample["features"].chunk(0)
    is_good = sample["is_good"].to_numpy()
    texts = np.split(
        features.flatten().to_numpy(), lengths_to_offsets(get_lengths(features))[1:-1]
    )
    margins = np.zeros(len(texts))
    folds = np.argsort(np.argsort(is_good, kind="stable")) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        svm = _LinearSVM.fit([texts[i] for i in train_idx], is_good[train_idx], cost)
        for held_out_idx in np.array_split(
            np.flatnonzero(folds == fold), len(texts) // 1000 + 1
        ):
            margins[held_out_idx] = svm.margins(features.take(held_out_idx))
    calibration = PlattCalibration.fit(
        margins, is_good.astype(float), (~is_good).astype(float)
    )
    return pa.Table.from_pylist(
        [{**vars(_LinearSVM.fit(texts, is_good, cost)), **vars(calibration)}]
    )


@dataclass(frozen=True)
class QualityModel:
    separator: _LinearSVM
    calibration: PlattCalibration

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        label_col: str = "quality",
        text_col: str = "text",
        sample_size: int = 6_000,
        cost: float = 1.0,
    ) -> QualityModel:
        """Train on a sample of at most ``sample_size`` documents labelled 0 or 1 in ``labels``.

        Other labels and null ids are ignored, an id with both labels counts as bad, and duplicate texts count once.
        Feature extraction is distributed, and the model is fitted in a single task. With no labels every text
        scores 0.5, and with only one class every text is assigned that class.
        """
        raw_labels = labels.select(
            top_level_col(id_col).alias("id"),
            top_level_col(label_col).try_cast("double").alias("label"),
        )
        valid_labels = raw_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        labels_by_id = valid_labels.groupBy("id").agg(
            (F.min("label") == 1).alias("is_good")
        )
        texts = documents.select(
            top_level_col(id_col).alias("id"), sanitise_text(text_col).alias("text")
        )
        sampled = bounded_sample(
            lookup_join(texts.select("id"), labels_by_id, ["id"]), sample_size
        )

        deduplicated = (
            texts.join(broadcast(sampled), "id")
            .groupBy("id", "is_good")
            .agg(F.max("text").alias("text"))
        )
        features = apply_to_column(
            documents.sparkSession,
            gram_features,
            col("text"),
            "array<int>",
            CACHE_SLICE_BYTES,
        )
        sort_key = xxhash64("text", "is_good")
        sample = deduplicated.select(
            sort_key.alias("order"), "is_good", features.alias("features")
        ).distinct()
        schema = "ratios array<float>, weights array<float>, bias double, slope double, intercept double"
        fitted = (
            sample.groupBy()
            .applyInArrow(lambda table: _train(table, cost), schema)
            .toArrow()
        )
        if not len(fitted):
            zeros = np.zeros(1 << FEATURE_BITS, np.float32)
            return cls(_LinearSVM(zeros, zeros, 0.0), PlattCalibration())
        ratios, weights, bias, slope, intercept = (
            column[0] for column in fitted.columns
        )
        svm = _LinearSVM(
            ratios.values.to_numpy(), weights.values.to_numpy(), bias.as_py()
        )
        return cls(svm, PlattCalibration(slope.as_py(), intercept.as_py()))

    def margins(self, texts: pa.Array) -> pa.DoubleArray:
        return pa.array(self.separator.margins(gram_features(texts)), pa.float64())


def _quality_score(documents: DataFrame, model: QualityModel, text_col: str) -> Column:
    margin = apply_to_column(
        documents.sparkSession,
        model.margins,
        sanitise_text(text_col),
        "double",
        CACHE_SLICE_BYTES,
    )
    return model.calibration.probability(margin)


def with_quality_score(
    documents: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text would be labelled good. Requires no shuffle.

    Null and empty texts have no features, so they are scored from the model's bias alone.
    """
    return with_struct_fields(
        documents, struct(_quality_score(documents, model, text_col).alias("score"))
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return documents.filter(_quality_score(documents, model, text_col) >= min_score)
