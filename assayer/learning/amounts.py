"""Regression models for positive amounts, used for imputation and anomaly detection.

Charges, weights and distances vary multiplicatively, and so do their typical errors, such as recording
cents as euros or grams as kilograms. All values are therefore modelled in log space.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    max_by,
    rint,
    when,
)

from assayer.functions.numbers import is_finite
from assayer.learning.subsets import TRAIN, subset
from assayer.operators.lookups import Lookup
from assayer.operators.quantiles import compute_column_quantiles
from assayer.session import pin
from assayer.tables import Table

# Pseudo-count that shrinks each category's intercept towards the global intercept. This keeps the fit
# stable even when every category value is unique.
PRIOR_WEIGHT = 0.02
# Values more than this many robust standard deviations above the median are treated as missing.
EXTREME_Z_SCORE = 5.0
# Rows whose residual in the first fit exceeds this many standard errors are excluded from the second fit.
RESIDUAL_TRIM_STDDEVS = 3.0

# Zero, negative and non-finite values are anomalous, but score lower than a unit error.
IMPLAUSIBLE_Z_SCORE = 4.0
INLIER_Z_SCORE = 2.5
MAX_ANOMALY_SCORE = 1000.0
MAX_FLAGGED_FRACTION = 0.03

_NORMAL_IQR = 1.349
_MIN_STDDEV = 0.01
_RIDGE_PENALTY = 1.0
# Rounding removes floating-point noise caused by summation order, so the same rows give the same model.
_ROUNDING_DIGITS = 6


@dataclass(frozen=True)
class RegressionSpec:
    """The target column and its predictors: positive numeric columns and one categorical column."""

    target: str
    numbers: Sequence[str]
    category: str


@dataclass(frozen=True)
class RobustScale:
    """The median and robust standard deviation of a column in log space."""

    centre: float = 0.0
    spread: float = 1.0

    def score(self, value: Column) -> Column:
        """Return the robust z-score in log space, or null unless the value is positive and finite."""
        return (ln(_positive_or_null(value)) - self.centre) / self.spread


@dataclass(frozen=True)
class AmountModel:
    """A quadratic regression of the target's z-score on the features' z-scores, with per-category intercepts."""

    relation: RegressionSpec
    scales: Mapping[str, RobustScale]
    weights: Mapping[str, float] = field(default_factory=dict)
    steps: Lookup | None = None
    common_step: float | None = None
    error: float = 1.0

    @classmethod
    def fit(cls, df: DataFrame, spec: RegressionSpec) -> AmountModel:
        """Fit by least squares, then refit without outliers to avoid bias. Only aggregates are shuffled."""
        scales = _fit_robust_scales(df, [spec.target, *spec.numbers])
        initial_model = cls(spec, scales)._refit(
            df, f"abs(_target) <= {EXTREME_Z_SCORE}"
        )
        return initial_model._refit(
            df,
            f"abs(_target - _expected) <= {RESIDUAL_TRIM_STDDEVS * initial_model.error}D",
        )

    def with_predictions(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted target, which is finite and positive for any input unless there was no training data."""
        scale = self.scales[self.relation.target]
        return self._adding(
            df, output_col, exp(scale.centre + scale.spread * col("_expected"))
        )

    def with_surprise(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an anomaly score: the largest magnitude among the row's z-scores and its standardised residual."""
        univariate_scores = [
            when(
                df[column].isNotNull(),
                coalesce(F.abs(score_col), lit(IMPLAUSIBLE_Z_SCORE)),
            )
            for score_col, column in {
                "_target": self.relation.target,
                **self._inputs,
            }.items()
        ]
        # A missing feature makes the prediction uncertain, so scale the residual by the target's overall spread.
        is_complete = (
            expr(" + ".join(self._inputs)).isNotNull()
            & df[self.relation.category].isNotNull()
        )
        residual_score = expr("abs(_target - _expected)") / when(
            is_complete, self.error
        ).otherwise(1.0)
        anomaly_score = least(
            greatest(lit(0.0), *univariate_scores, residual_score),
            lit(MAX_ANOMALY_SCORE),
        )
        return self._adding(df, output_col, rint(anomaly_score * 100) / 100)

    @property
    def _inputs(self) -> dict[str, str]:
        return {
            f"_input_{index}": name for index, name in enumerate(self.relation.numbers)
        }

    def _terms(self) -> list[str]:
        """Return the regression terms as SQL. Missing features are median-imputed and get an indicator term."""
        linear = [f"{score_col}_used" for score_col in self._inputs]
        quadratic = [
            f"{first} * {second}"
            for first, second in combinations_with_replacement(linear, 2)
        ]
        return [
            *linear,
            *quadratic,
            *[
                f"IF({score_col} <= {EXTREME_Z_SCORE}, 0D, 1D)"
                for score_col in self._inputs
            ],
        ]

    def _scored(self, df: DataFrame) -> DataFrame:
        """Add the feature and ``_target`` z-scores, the category ``_level`` and the predicted z-score ``_expected``."""
        columns = {"_target": self.relation.target, **self._inputs}
        scores = {
            score_col: self.scales[name].score(df[name])
            for score_col, name in columns.items()
        }
        imputed_scores = {
            f"{score_col}_used": expr(
                f"IF({score_col} <= {EXTREME_Z_SCORE}, greatest({score_col}, -{EXTREME_Z_SCORE}D), 0D)"
            )
            for score_col in self._inputs
        }
        polynomial = expr(
            " + ".join(
                [
                    "0D",
                    *[f"{weight}D * {term}" for term, weight in self.weights.items()],
                ]
            )
        )
        features_df = df.withColumns(
            {**scores, "_level": df[self.relation.category].cast("string")}
        )
        intercept = lit(self.common_step).cast("double")
        if self.steps:
            features_df = self.steps.join(features_df, "left")
            intercept = coalesce("_step", intercept)
        return features_df.withColumns(imputed_scores).withColumn(
            "_expected", intercept + polynomial
        )

    def _adding(self, df: DataFrame, output_col: str, result: Column) -> DataFrame:
        scored_df = self._scored(df)
        return scored_df.withColumn(output_col, result).drop(
            *(set(scored_df.columns) - set(df.columns))
        )

    def _refit(self, df: DataFrame, inlier_condition: str) -> AmountModel:
        """Solve least squares on the inliers from per-category and overall Gram matrices aggregated in Spark."""
        terms = self._terms()
        factors = ["1D", *terms, "_target"]
        indices = range(len(factors))

        def build_matrix(cell_sql: Callable[[int, int], str]) -> Column:
            rows = [
                ", ".join(cell_sql(min(i, j), max(i, j)) for j in indices)
                for i in indices
            ]
            return expr(f"array({', '.join(f'array({row})' for row in rows)})")

        gram_matrix = build_matrix(
            lambda i, j: f"sum(({factors[i]}) * ({factors[j]}))"
        ).alias("sums")
        gram_df = (
            self._scored(df)
            .groupBy("_level", expr(inlier_condition).alias("trusted"))
            .agg(gram_matrix)
        )
        level_stats_df = pin(gram_df)
        smoothed_count = f"(sums[0][0] + {PRIOR_WEIGHT}D)"
        aggregates = (
            build_matrix(lambda i, j: f"sum(sums[{i}][{j}])"),
            build_matrix(
                lambda i, j: f"sum(sums[0][{i}] * sums[0][{j}] / {smoothed_count})"
            ),
            expr(f"sum(sums[0][0] / {smoothed_count})"),
        )
        total_gram, between_gram, intercept_dof = (
            level_stats_df.filter("trusted").select(*aggregates).first()
        )
        if intercept_dof is None:
            return self

        row_count = total_gram[0][0]
        means = np.array(total_gram[0][1:]) / total_gram[0][0]
        centring = np.column_stack([-means, np.eye(len(means))])
        scatter = centring @ np.subtract(total_gram, between_gram) @ centring.T
        weights = np.linalg.solve(
            scatter[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(terms)), scatter[:-1, -1]
        )
        residual_coefs = np.append(-weights, 1)
        global_intercept = round(float(means @ residual_coefs), _ROUNDING_DIGITS)
        residual_sum = " + ".join(
            f"{coef}D * sums[0][{i}]"
            for i, coef in enumerate((residual_coefs @ centring).tolist())
        )
        # If a category has no inliers, use its outliers: the category itself is unusual, not its individual rows.
        selected_df = (
            level_stats_df.filter("trusted IS NOT NULL")
            .groupBy("_level")
            .agg(max_by("sums", "trusted").alias("sums"))
        )
        intercepts_df = selected_df.selectExpr(
            "_level",
            f"round({global_intercept}D + ({residual_sum}) / {smoothed_count}, {_ROUNDING_DIGITS}) AS _step",
        )
        return replace(
            self,
            weights=dict(
                zip(terms, weights.round(_ROUNDING_DIGITS).tolist(), strict=True)
            ),
            steps=Lookup(intercepts_df, ["_level"]),
            common_step=global_intercept,
            error=round(
                math.sqrt(
                    max(
                        residual_coefs
                        @ scatter
                        @ residual_coefs
                        / (row_count - intercept_dof),
                        _MIN_STDDEV**2,
                    )
                ),
                _ROUNDING_DIGITS,
            ),
        )


def impute_amounts(table: Table, spec: RegressionSpec) -> DataFrame:
    """Add ``subset``, ``predicted_<target>`` and ``final_<target>``, which preserves finite positive targets.

    Null, zero, negative and non-finite targets are imputed and marked ``filled``. Held-out rows do not affect the fit.
    """
    valid_target = _positive_or_null(table.column(spec.target).value)
    prediction_col = f"predicted_{spec.target}"
    split_df = table.frame.withColumn(
        "subset", subset(table.row_key.value, valid_target.isNotNull(), "filled")
    )
    predictions_df = AmountModel.fit(
        split_df.filter(col("subset") == TRAIN), spec
    ).with_predictions(split_df, prediction_col)
    return predictions_df.withColumn(
        f"final_{spec.target}", coalesce(valid_target, prediction_col)
    )


def score_anomalies(
    df: DataFrame,
    spec: RegressionSpec,
    max_flagged_fraction: float = MAX_FLAGGED_FRACTION,
) -> DataFrame:
    """Add ``anomaly_score`` (in standard deviations) and ``is_anomaly``, true for at most the given fraction of rows."""
    scored_df = AmountModel.fit(df, spec).with_surprise(df, "anomaly_score")
    # Scores are capped and rounded to two decimals, so the histogram is bounded regardless of table size.
    histogram = (
        scored_df.groupBy(greatest("anomaly_score", lit(INLIER_Z_SCORE)))
        .count()
        .collect()
    )
    remaining_budget = max_flagged_fraction * sum(
        row_count for _, row_count in histogram
    )
    threshold = INLIER_Z_SCORE
    for score, row_count in sorted(histogram, reverse=True):
        remaining_budget -= row_count
        if remaining_budget < 0:
            threshold = score
            break
    return scored_df.withColumn("is_anomaly", col("anomaly_score") > threshold)


def _positive_or_null(value: Column) -> Column:
    return when(is_finite(value) & (value > 0), value.cast("double"))


def _fit_robust_scales(
    df: DataFrame, column_names: Sequence[str]
) -> dict[str, RobustScale]:
    positives = Table(
        "positives",
        df.select(*[_positive_or_null(df[name]).alias(name) for name in column_names]),
    )
    scales = dict.fromkeys(column_names, RobustScale())
    for column, quartiles in compute_column_quantiles(
        positives.columns(), [0.25, 0.5, 0.75], exact=False
    ).items():
        lower, median, upper = map(math.log, quartiles)
        scales[column.name] = RobustScale(
            median, max((upper - lower) / _NORMAL_IQR, _MIN_STDDEV)
        )
    return scales
