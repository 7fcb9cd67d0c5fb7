"""Tests for the trained models, evaluated on held-out rows."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, upper, when

from assayer import Table
from assayer.learning.amounts import RegressionSpec, impute_amounts, score_anomalies
from assayer.learning.columns import learn_roles, learn_types
from tests.comparison import assert_rows_equal

RELATION = RegressionSpec("price", ("weight", "distance"), "service")
ORDER_SCHEMA = "id bigint, price double, weight double, distance double, service string"
EDGE_CASE_ORDERS = [
    (5001, None, None, None, None),
    (5002, 0.0, math.nan, -1.0, "unheard of"),
    (5003, -3.0, 1e300, math.inf, "slow"),
    (5004, 10.0, 1e-300, 0.0, "fast"),
]


@pytest.fixture
def catalog(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/catalog_columns.parquet")


@pytest.fixture
def orders(make_table):
    """Generate orders with 5% price noise, every 199th price in cents and every 251st weight in grams."""
    rng, rows = np.random.default_rng(8), []
    for order_id in range(1, 3001):
        weight = rng.lognormal(2, 0.8)
        distance = rng.uniform(10, 1500)
        is_fast = rng.random() < 0.3
        price = (
            (5 + 0.002 * weight * distance)
            * (2 if is_fast else 1)
            * rng.lognormal(0, 0.05)
        )
        price = price * (1 if order_id % 199 else 100)
        weight = weight * (1 if order_id % 251 else 1000)
        rows.append((order_id, price, weight, distance, "fast" if is_fast else "slow"))
    return make_table(ORDER_SCHEMA, rows + EDGE_CASE_ORDERS)


@pytest.mark.parametrize(
    ("learn", "answer", "predicted", "wrong"),
    [
        (learn_roles, "steward_role", "label", "pii"),
        (learn_types, "steward_type", "inferred_data_type", "date"),
    ],
)
def test_column_classifier_is_accurate_without_label_leakage(
    catalog, learn, answer, predicted, wrong
):
    predictions_df = learn(catalog)
    is_correct = (col(answer) == col(predicted)).cast("int")
    assert (
        predictions_df.where("subset = 'held_out'").select(avg(is_correct)).first()[0]
        >= 0.85
    )

    mislabeled_df = catalog.withColumn(
        answer, when(col("column_id") % 5 == 0, wrong).otherwise(col(answer))
    )
    uppercased_df = mislabeled_df.withColumn(
        "column_name", upper("column_name")
    ).repartition(5)
    assert_rows_equal(
        learn(uppercased_df).select("column_id", predicted),
        predictions_df.select("column_id", predicted),
    )


@pytest.mark.parametrize(
    ("known", "expected"),
    [
        (("no role", None), ("category", "string")),
        (("timestamp", "date"), ("timestamp", "date")),
    ],
)
def test_classifies_all_columns_with_minimal_training_data(
    make_table, catalog, known, expected
):
    rows = [
        (1, "t", "due", 1, "string", [None, ""], *known),
        (2, "t", "", 2, "blob", None, None, None),
    ]
    minimal_catalog_df = make_table(catalog.schema.toDDL(), rows).frame
    roles = learn_roles(minimal_catalog_df).collect()
    assert [(row.label, 0 <= row.confidence <= 1) for row in roles] == [
        (expected[0], True)
    ] * 2
    assert [
        row.inferred_data_type for row in learn_types(minimal_catalog_df).collect()
    ] == [expected[1]] * 2


def test_imputation_beats_median_baseline_despite_outliers(orders):
    imputed_pdf = impute_amounts(orders, RELATION).toPandas()
    train_pdf, held_out_pdf = (
        imputed_pdf[imputed_pdf.subset == name] for name in ("train", "held_out")
    )
    median_abs_error = (
        (held_out_pdf.predicted_price - held_out_pdf.price).abs().median()
    )
    assert (
        median_abs_error
        < 0.2 * (held_out_pdf.price - train_pdf.price.median()).abs().median()
    )
    assert (
        np.isfinite(imputed_pdf.predicted_price).all()
        and (imputed_pdf.predicted_price > 0).all()
    )
    assert imputed_pdf.final_price.equals(
        imputed_pdf.price.where(
            imputed_pdf.subset != "filled", imputed_pdf.predicted_price
        )
    )
    assert set(imputed_pdf[imputed_pdf.subset == "filled"].id) == {5001, 5002, 5003}


def test_imputation_fits_each_service_level_at_high_cardinality(spark):
    features_df = spark.range(20_000).selectExpr(
        "id", "double(1 + id % 7) AS weight", "double(9 + id % 11) AS distance"
    )
    orders_df = features_df.selectExpr(
        "*",
        "string(id % 999) AS service",
        "(1 + id % 999) * sqrt(weight * distance) AS price",
    )
    held_out_df = impute_amounts(Table("orders", orders_df), RELATION).where(
        "subset = 'held_out'"
    )
    assert (
        held_out_df.selectExpr("max(abs(predicted_price / price - 1))").first()[0]
        < 0.01
    )


def test_held_out_prices_do_not_affect_predictions(orders):
    perturbed = Table(
        "orders",
        orders.frame.withColumn(
            "price", expr("IF(id % 5 = 0, 1e6, price)")
        ).repartition(3),
    )
    assert_rows_equal(
        *(
            impute_amounts(table, RELATION).select("id", "predicted_price")
            for table in (perturbed, orders)
        )
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [(EDGE_CASE_ORDERS[:3], None), (EDGE_CASE_ORDERS, 10.0)]
)
def test_imputation_with_zero_or_one_training_row(make_table, rows, expected):
    imputed_df = impute_amounts(make_table(ORDER_SCHEMA, rows), RELATION)
    assert_rows_equal(imputed_df.select("predicted_price"), [(expected,)] * len(rows))


def test_unit_errors_have_highest_anomaly_scores(orders):
    scored_pdf = score_anomalies(orders.frame, RELATION).toPandas()
    anomalies_pdf = scored_pdf[scored_pdf.is_anomaly]
    inliers_pdf = scored_pdf[~scored_pdf.is_anomaly]
    assert np.isfinite(scored_pdf.anomaly_score).all()
    assert len(anomalies_pdf) <= 0.03 * len(scored_pdf)
    assert anomalies_pdf.anomaly_score.min() > inliers_pdf.anomaly_score.max()
    assert {*range(199, 3001, 199), *range(251, 3001, 251)} <= set(anomalies_pdf.id)


def test_duplicate_outliers_have_same_score_and_flag(orders):
    duplicates_df = orders.frame.where("id = 199").withColumn(
        "id", expr("explode(sequence(9000, 9200))")
    )
    scored_df = score_anomalies(orders.frame.union(duplicates_df), RELATION)
    assert (
        scored_df.where("id >= 9000")
        .select("anomaly_score", "is_anomaly")
        .distinct()
        .count()
        == 1
    )
    assert scored_df.where("is_anomaly").count() <= 0.03 * scored_df.count()
