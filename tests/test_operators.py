"""Tests for core operators against brute-force results, forcing small inputs through the large-data code paths."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from assayer import Table
from assayer.isolation import attempt_batch_with_bisection, survivors
from assayer.operators.components import connected_components
from assayer.operators.distinct import compute_column_statistics
from assayer.operators.frames import except_distinct
from assayer.operators.lookups import lookup_join
from assayer.operators.moments import compute_column_moments
from assayer.operators.ordering import (
    get_latest_rows,
    find_sequence_violations,
    with_running_totals,
)
from assayer.operators.quantiles import (
    compute_column_quantiles,
    compute_group_quantiles,
)
from assayer.operators.sampling import adaptive_sample, in_key_sample
from tests.comparison import assert_rows_equal

PROBABILITIES = [0, 0.07, 0.25, 0.5, 0.999, 1]


def test_column_quantiles_are_exact_across_distributions(make_table):
    rng = np.random.default_rng(1)
    columns = {
        "both_signs": rng.normal(0, 1e-3, 501),
        "crowded": 5e12 + rng.random(501),
        "wide": 10.0 ** rng.uniform(-200, 200, 501),
        "tied": rng.choice([-0.0, 0.0, 1.0, 1.0 + 2**-52], 501),
    }
    rows = [
        *zip(*(values.tolist() for values in columns.values())),
        (math.nan, math.inf, -math.inf, None),
    ]
    table = make_table(", ".join(f"{name} double" for name in columns), rows)
    for column, actual in compute_column_quantiles(
        table.columns(), PROBABILITIES
    ).items():
        assert actual == pytest.approx(
            np.quantile(columns[column.name], PROBABILITIES), rel=1e-13, abs=0
        )


def test_column_without_finite_values_has_no_quantiles(make_table):
    assert (
        compute_column_quantiles(
            make_table("value double", [None, math.nan]).columns(), [0.5]
        )
        == {}
    )


def test_quantiles_reject_out_of_range_probability(make_table):
    with pytest.raises(ValueError, match="from 0 to 1"):
        compute_column_quantiles(make_table("value double", [1.0]).columns(), [1.5])


def test_group_quantiles_handle_skewed_and_null_keys(make_table, as_if_large):
    rng = random.Random(2)
    groups = {
        "hot": [round(rng.gauss(0, 5), 1) for _ in range(900)],
        "adjacent doubles": [1 + rng.randrange(500) * 2**-52 for _ in range(1001)],
        None: [3.0, 1.0, 2.0],
        "single": [7.0],
    }
    table = make_table(
        "name string, value double",
        [(name, value) for name, values in groups.items() for value in values],
    )
    actual = dict(
        compute_group_quantiles(
            table.frame, ["name"], col("value"), PROBABILITIES
        ).collect()
    )
    assert actual == {
        name: pytest.approx(np.quantile(values, PROBABILITIES))
        for name, values in groups.items()
    }
    assert (
        actual["adjacent doubles"]
        == np.quantile(groups["adjacent doubles"], PROBABILITIES).tolist()
    )


def test_running_totals_accumulate_across_block_boundaries(spark, as_if_large):
    df = spark.range(400).selectExpr(
        "IF(id < 390, 'hot', NULL) AS name", "id", "id AS amount"
    )
    totals_df = with_running_totals(df, ["name"], ["id"], ["amount"]).select(
        "id", "amount_upto", "amount_total"
    )
    groups = (range(390), range(390, 400))
    assert_rows_equal(
        totals_df,
        [
            (row_id, sum(range(ids.start, row_id + 1)), sum(ids))
            for ids in groups
            for row_id in ids
        ],
    )


@pytest.mark.parametrize(
    ("groups", "copies", "pieces"), [(2, 3000, 1), (2, 3000, 5), (2000, 2, 5)]
)
def test_finds_sequence_violations_across_group_sizes(
    make_table, as_if_large, groups, copies, pieces
):
    rng = random.Random(3)
    rows = [
        (rng.randrange(groups), position, rng.randrange(9)) for position in range(9000)
    ] + [(0, 150, -1)] * copies
    df = make_table("name int, place int, value int", rows).frame.repartition(pieces)
    violations_df = find_sequence_violations(
        df,
        ["name"],
        ["place", "value"],
        lambda previous: col("value") < previous["value"],
    )
    expected = [
        (*row, previous)
        for previous, row in pairwise(sorted(rows))
        if row[0] == previous[0] and row[2] < previous[2]
    ]
    assert_rows_equal(violations_df, expected)


def test_get_latest_rows_does_not_mix_fields_across_versions(make_table):
    table = make_table(
        "id int, version int, note string",
        [(1, None, "a"), (1, 2, None), (1, 1, "b"), (2, None, "c")],
    )
    assert_rows_equal(
        get_latest_rows(table.frame, ["id"], ["version"]),
        [(1, 2, None), (2, None, "c")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, as_if_large, how):
    skewed_df = spark.range(0, 6000, numPartitions=6).selectExpr(
        "id", "int(IF(id % 3 = 0, 7, nullif(id % 100, 1))) AS k"
    )
    lookup_df = spark.range(50).selectExpr("nullif(id, 2) AS k", "-id AS found")
    expected_df = skewed_df.join(
        lookup_df.withColumnRenamed("k", "other"), expr("k <=> other"), how
    ).drop("other")
    assert_rows_equal(lookup_join(skewed_df, lookup_df, ["k"], how), expected_df)


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k"
    )
    joined_df = lookup_join(skewed_df, spark.range(20_000).toDF("k"), ["k"]).select(
        "k", spark_partition_id()
    )
    rows_per_partition = Counter(
        partition_id for key, partition_id in joined_df.collect() if key == 0
    )
    assert max(rows_per_partition.values()) <= rows_per_partition.total() / 2


def test_connected_components_on_path_star_and_cycle_graphs(make_table):
    path_nodes = random.Random(4).sample(range(100), 100)
    star_edges = [(300, leaf) for leaf in range(200, 250)]
    cycle_edges = [(401, 402), (402, 400), (400, 401)]
    edges = [*pairwise(path_nodes), *star_edges, *cycle_edges, (500, 500)]
    roots_df = connected_components(
        make_table("left bigint, right bigint", edges).frame
    )
    components = (range(100), [*range(200, 250), 300], range(400, 403))
    assert_rows_equal(
        roots_df,
        [(node, component[0]) for component in components for node in component[1:]],
    )


def test_column_statistics_count_distinct_values_across_types(make_table):
    table = make_table(
        "whole bigint, number double, text string, list array<int>, pairs map<string,int>, bytes binary",
        [
            (-(2**63), 0.0, "a", [], {"a": 1}, b"a"),
            (-1, -0.0, "A", [None], {"a": 1}, b"a"),
            (63, math.nan, "", [], {}, b"b"),
            (2**63 - 1, math.nan, None, None, None, None),
            (63, math.inf, "a", [1], None, None),
        ],
    )
    assert_rows_equal(
        compute_column_statistics(table.columns()),
        [
            (0, 5, 0, 4, str(-(2**63)), str(2**63 - 1)),
            (1, 5, 0, 3, "0.0", "0.0"),
            (2, 4, 1, 3, "", "a"),
            (3, 4, 1, 3, None, None),
            (4, 3, 2, 2, None, None),
            (5, 3, 2, 2, "a", "b"),
        ],
    )


def test_column_statistics_compare_variants_as_strings(spark):
    table = Table(
        "things",
        spark.range(5).selectExpr("parse_json(string(nullif(id % 3, 2))) AS document"),
    )
    assert_rows_equal(
        compute_column_statistics(table.columns()), [(0, 4, 1, 2, "0", "1")]
    )


def test_except_distinct_treats_nulls_as_equal(make_table):
    df, existing_df = (
        make_table("a int, b int", rows).frame
        for rows in ([(1, None), (2, None), (2, None)], [(1, None)])
    )
    assert_rows_equal(except_distinct(df, existing_df), [(2, None)])


def test_extreme_outlier_does_not_overflow_stddev(make_table):
    column = make_table("value double", [*map(float, range(999)), 1e200]).column(
        "value"
    )
    z_score = compute_column_moments([column])[column].z_score(column.value)
    assert_rows_equal(
        column.table.frame.filter(F.abs(z_score) >= 3).select(z_score),
        [(999 / math.sqrt(1000),)],
    )


@pytest.mark.parametrize(("rows", "fraction"), [(50_000, 0.01), (4_000_000, 0.0025)])
def test_adaptive_sample_is_uniform_capped_and_deterministic(spark, rows, fraction):
    sample = adaptive_sample(Table("numbers", spark.range(rows)))
    sampled_ids = [row.id for row in sample.table.frame.collect()]
    expected_per_half = fraction * rows / 2
    assert sample.fraction == fraction
    assert len(set(sampled_ids)) == len(sampled_ids) <= 10_000
    assert all(
        abs(count - expected_per_half) <= 5 * math.sqrt(expected_per_half)
        for count in Counter(key < rows / 2 for key in sampled_ids).values()
    )
    assert_rows_equal(
        adaptive_sample(Table("numbers", spark.range(rows))).table.frame,
        [(key,) for key in sampled_ids],
    )


def test_adaptive_sample_is_independent_of_file_partitioning(spark, tmp_path):
    spark.range(0, 60_000, numPartitions=12).write.parquet(str(tmp_path / "numbers"))
    samples = []
    for min_partitions in ("1", "12"):
        session = spark.newSession()
        session.conf.set("spark.sql.files.minPartitionNum", min_partitions)
        samples.append(
            adaptive_sample(
                Table("numbers", session.read.parquet(str(tmp_path / "numbers")))
            ).table.frame
        )
    assert_rows_equal(*samples)
    assert samples[0].count() == pytest.approx(600, abs=5 * math.sqrt(600))


def test_smaller_key_sample_is_subset_of_larger_sample(spark):
    keys_df = spark.range(5000)
    small_sample, large_sample = (
        set(keys_df.filter(in_key_sample(keys_df.id, fraction)).collect())
        for fraction in (0.01, 0.1)
    )
    assert small_sample and small_sample < large_sample


def test_errors_are_isolated_to_failing_item(spark):
    attempts = attempt_batch_with_bisection(
        spark, [1, 2, 0, 4, 5], lambda numbers: [20 // number for number in numbers]
    )
    assert [attempt.result for attempt in attempts] == [20, 10, None, 5, 4]
    assert isinstance(attempts[2].error, ZeroDivisionError)
    assert survivors(spark, [1, 0, 4], lambda number: 20 // number) == [20, 5]
