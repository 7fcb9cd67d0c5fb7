"""Boundary tests for profiling, type and role inference, and anomaly detection. All contact details are synthetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from assayer import Run, Table
from assayer.plans.metadata import check_types, detect_anomalies, label_columns
from assayer.profiling.anomalies import (
    detect_column_anomalies,
    detect_daily_null_spikes,
    find_rare_values,
)
from assayer.profiling.columns import compute_approximate_profile, sample_values
from assayer.profiling.discovery import describe_columns, with_row_ids
from assayer.profiling.roles import infer_column_roles
from assayer.profiling.types import infer_types, suggest_narrower_types
from tests.comparison import assert_rows_equal


def test_type_inference_requires_95_percent_of_values_to_match(make_table):
    columns = {
        "int": ["1"] * 19 + ["n/a"],
        "string": ["1"] * 18 + ["n/a", ""],
        "bigint": ["1"] * 10 + ["1234567890"] * 10,
        "double": ["1"] * 10 + [" 1E3 ", "9" * 19] * 5,
        "boolean": ["Y", " no"] + [None] * 18,
        "date": ["2024-02-29"] * 19 + ["2023-02-29"],
        "timestamp": ["2024-02-29T10:00"] * 20,
    }
    table = make_table(
        ", ".join(f"`{name}` string" for name in columns), zip(*columns.values())
    )
    assert_rows_equal(
        infer_types(table.columns()).select("column_name", "inferred_data_type"),
        zip(columns, columns),
    )


def test_type_narrowing_respects_exact_type_bounds(make_table):
    table = make_table(
        "fits bigint, beyond bigint, whole double, huge double, midnight timestamp_ntz, unused bigint",
        [
            (-(2**31), 2**31, -0.0, -(2.0**63), datetime(2024, 3, 31), None),
            (2**31 - 1, 0, 1e18, math.nan, None, None),
        ],
    )
    assert_rows_equal(
        suggest_narrower_types(table.columns()).select(
            "inferred_data_type", "blocking_count"
        ),
        [
            ("int", 0),
            ("bigint", 1),
            ("bigint", 0),
            ("double", 2),
            ("date", 0),
            ("bigint", 0),
        ],
    )


def test_assigns_first_matching_role(spark):
    expected_roles = {
        "least(id, 8) AS Order_ID": "primary_key",
        "least(id, 7) AS customer_id": "category",
        "nullif(id, 0) AS partkey": "category",
        "IF(id < 5, ' 2024-01-01 or so', 'unknown') AS birth": "timestamp",
        "IF(id < 5, '+999 1234567', 'none') AS reach": "pii",
        "id AS passport_no": "pii",
        "id / 2 AS price": "measure",
        "array(id) AS parts": "category",
    }
    table = Table("things", spark.range(10).selectExpr(*expected_roles))
    assert [row.label for row in infer_column_roles(table.columns()).collect()] == list(
        expected_roles.values()
    )


def test_finds_rare_values_only_in_low_cardinality_columns(spark):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id < 2 THEN '' WHEN id < 5 THEN 'three' WHEN id > 5 THEN 'usual' END AS code",
        "string(least(id, 999)) AS just_few_enough",
        "string(least(id, 1000)) AS too_many",
    )
    rare_values_df = find_rare_values(Table("things", df).columns())
    assert_rows_equal(
        rare_values_df.groupBy("column_name").sum("row_count"),
        [("code", 2), ("just_few_enough", 999)],
    )


def test_nulls_take_precedence_when_anomalies_tie(spark):
    df = spark.range(100).selectExpr(
        "id AS fine",
        "CASE WHEN id = 0 THEN 1e6 WHEN id > 1 THEN id END AS tied",
        "IF(id < 5, -1e6, id) AS far",
        "IF(id = 0, 1e6, 1) AS flat",
    )
    assert_rows_equal(
        detect_column_anomalies(Table("things", df), Run()).drop(
            "table", "detected_at"
        ),
        [
            ("fine", "No anomaly detected", 0.0, "Low", 0.0),
            ("tied", "nulls", 0.01, "Medium", 0.5),
            ("far", "outliers", 0.05, "High", 1.0),
            ("flat", "No anomaly detected", 0.0, "Low", 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("days_later", "nulls", "is_spike"), [(28, 4, True), (28, 3, False), (29, 4, False)]
)
def test_null_spike_must_exceed_three_times_28_day_baseline(
    make_table, days_later, nulls, is_spike
):
    start_date = date(2024, 1, 1)
    nulls_by_day = {start_date: 1, start_date + timedelta(days_later): nulls}
    rows = [
        (day, None if i < null_count else i)
        for day, null_count in nulls_by_day.items()
        for i in range(10)
    ]
    table = make_table("day date, value int", rows)
    spikes_df = detect_daily_null_spikes(table.columns("value"), col("day"))
    assert_rows_equal(
        spikes_df.select("batch_date", "is_spike"), zip(nulls_by_day, (False, is_spike))
    )


def test_approximate_distinct_counts_are_within_five_percent(spark):
    df = spark.range(300_000).selectExpr(
        "id",
        "string(id % 30000) AS text",
        "'' AS blank",
        "double('nan') AS nan",
        "int(NULL) AS unused",
    )
    profile_df = compute_approximate_profile(Table("things", df).columns())
    estimates = dict(profile_df.select("column_name", "distinct_estimate").collect())
    assert estimates == pytest.approx(
        {"id": 300_000, "text": 30_000, "blank": 1, "nan": 1, "unused": 0}, rel=0.05
    )
    assert estimates["id"] <= 300_000


def test_sample_values_are_distinct_and_unmodified(make_table):
    table = make_table(
        "text string, number double, price decimal(9,2), unused int",
        [
            ("", math.nan, Decimal(1), None),
            ("it's", 0.1, Decimal(1), None),
            (" ", 0.1, None, None),
            (None, None, None, None),
        ],
    )
    assert_rows_equal(
        sample_values(table.columns()),
        enumerate([["", " ", "it's"], ["0.1", "NaN"], ["1.00"], []]),
    )


def test_preview_values_come_from_same_row(make_table):
    tables = [
        make_table("a int, b int", [(n, -n) for n in range(1, 50)]),
        make_table("A int", [], "empty"),
    ]
    column_info = {row.column_name: row for row in describe_columns(tables).collect()}
    assert column_info["b"].preview_value == f"-{column_info['a'].preview_value}"
    assert (column_info["A"].preview_value, column_info["A"].shared_by) == (
        None,
        "empty,things",
    )


def test_duplicate_rows_get_unique_row_ids(make_table):
    table = with_row_ids(make_table("a int", [1] * 20))
    assert table.frame.select(table.row_key.value).distinct().count() == 20


@pytest.mark.parametrize("job", [check_types, label_columns, detect_anomalies])
def test_skips_unreadable_table_and_overwrites_previous_results(lake, make_table, job):
    lake.bronze.overwrite("good", make_table("a string", ["1"]).frame)
    for file in lake.bronze.overwrite(
        "broken", make_table("a string", ["1"]).frame
    ).inputFiles():
        Path(urlparse(file).path).write_text("deliberately corrupted for the test")
    assert [row[0] for row in job(lake.bronze, lake.metadata).collect()] == ["good"]
    assert job(lake.bronze, lake.metadata, "broken").isEmpty()
