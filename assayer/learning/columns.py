"""Predict the roles and types of a catalog's columns from labels provided by data stewards.

Each column is represented by a few features and classified with naive Bayes. Training only sums counts, so it
takes one pass and is independent of partitioning. Feature hashing bounds the model size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    mask,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from assayer.learning.subsets import TRAIN, subset
from assayer.profiling.roles import CATEGORY, ROLES
from assayer.profiling.types import TYPE_HIERARCHY

TYPES = (*TYPE_HIERARCHY, "string")

NUM_FEATURE_BUCKETS = 2**16
SMOOTHING = 0.01


def learn_roles(catalog: DataFrame) -> DataFrame:
    """Train a role classifier on ``steward_role`` and add ``subset``, ``label`` and ``confidence``.

    Features are derived from ``column_name``, ``ordinal``, ``data_type`` and the shapes of the ``sample_values``.
    """
    samples = array_compact(coalesce("sample_values", array()))
    features = concat(
        _name_features(),
        array(
            _build_feature("first", col("ordinal") == 1),
            _build_feature("first of type", col("ordinal") == 1, _declared_type()),
        ),
        transform(samples, lambda value: _build_feature("shape", _value_shape(value))),
        transform(
            samples,
            lambda value: _build_feature(
                "century", when(value.substr(5, 1) == "-", value.substr(1, 2))
            ),
        ),
    )
    return _classify(catalog, features, "steward_role", ROLES, CATEGORY)


def learn_types(catalog: DataFrame) -> DataFrame:
    """Train a type classifier on ``steward_type`` and add ``subset``, ``inferred_data_type`` and ``is_matched``.

    Features are derived only from ``column_name`` and ``data_type``, so no column values need to be read.
    """
    predictions_df = _classify(
        catalog, _name_features(), "steward_type", TYPES, "string"
    )
    compared_df = predictions_df.withColumn(
        "is_matched", col("label").eqNullSafe(_declared_type())
    )
    return compared_df.withColumnRenamed("label", "inferred_data_type")


def _build_feature(prefix: str, *parts: Column) -> Column:
    return concat_ws(":", lit(prefix), *parts)


def _declared_type() -> Column:
    return lower("data_type")


def _name_features() -> Column:
    """Build features for the declared type, the name, their combination and each word in the name, ignoring digits."""
    words = regexp_extract_all(lower("column_name"), lit(r"\p{L}+"), 0)
    column_features = array(
        _build_feature("type", _declared_type()),
        _build_feature("name", words),
        _build_feature("typed name", _declared_type(), words),
    )
    return concat(
        column_features, transform(words, lambda word: _build_feature("word", word))
    )


def _value_shape(value: Column) -> Column:
    """Collapse each run of uppercase letters, lowercase letters or digits to one symbol: ``Anna 12`` gives ``Aa 9``.

    Runs of five or more digits become ``99``, since they suggest an id rather than a quantity.
    """
    masked = mask(value, lit("A"), lit("a"), lit("9"))
    return regexp_replace(masked, r"(99)9{3,}+|([Aa9])\2++", "$1$2")


def _classify(
    catalog: DataFrame,
    features: Column,
    label_col: str,
    allowed_labels: Sequence[str],
    default_label: str,
) -> DataFrame:
    split_df = catalog.withColumn(
        "subset",
        subset(col("column_id"), col(label_col).isin(*allowed_labels), "unlabelled"),
    )
    is_training = col("subset") == TRAIN
    classes = sorted(
        row[label_col]
        for row in split_df.filter(is_training).select(label_col).distinct().collect()
    )
    if not classes:
        return split_df.withColumns(
            {"label": lit(default_label), "confidence": lit(0.0)}
        )

    hasher = HashingTF(
        inputCol="clues",
        outputCol="features",
        numFeatures=NUM_FEATURE_BUCKETS,
        binary=True,
    )
    features_df = hasher.transform(split_df.withColumn("clues", features))
    class_index = array_position(lit(classes), col(label_col)) - 1
    model = NaiveBayes(smoothing=SMOOTHING).fit(
        features_df.filter(is_training).withColumn("label", class_index)
    )
    return model.transform(features_df).select(
        *split_df.columns,
        lit(classes)[col("prediction").cast("int")].alias("label"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )
