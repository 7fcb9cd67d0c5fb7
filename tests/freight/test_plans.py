"""Check the physical plan properties that the queries rely on to scale to large tables."""

import re

import pytest

from assayer.freight.cleaning import numbers, texts
from assayer.freight.rules import distributions, rows, statistics
from assayer.freight.validation import history, suites


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query, input_dir: str = data_dir) -> str:
        query(spark, input_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (rows.missing_values, 3),
        (rows.values_out_of_range, 2),
        (rows.pattern_mismatches, 3),
        (rows.contacts_in_free_text, 3),
        (rows.unknown_keys, 2),
        (texts.cleaned_categories, 1),
        (numbers.filled_orders, 1),
        (numbers.imputed_amounts, 1),
        (history.enriched_log, 1),
    ],
)
def test_row_level_queries_scan_each_table_once_without_shuffles_or_python_udfs(
    plan_of, query, tables
):
    plan = plan_of(query)
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (tables, 0)
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        rows.times_stepping_down,
        rows.distances_rising,
        distributions.reading_shifts,
        statistics.commonest_values,
    ],
)
def test_ordering_and_ranking_avoid_single_partition_and_cross_join(plan_of, query):
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan_of(query))


def test_groups_are_split_into_blocks_only_when_skewed(plan_of, odd_dir):
    assert steps(plan_of(rows.distances_rising), "Exchange") == 1
    assert "_block" in plan_of(rows.distances_rising, odd_dir)


def test_global_order_check_shuffles_once_for_rows_and_once_for_results(plan_of):
    plan = plan_of(rows.times_stepping_down)
    assert (
        steps(plan, "Exchange") == 2 * steps(plan, "Scan parquet")
        and "rangepartitioning" not in plan
    )


def test_unused_columns_and_nested_fields_are_pruned(plan_of):
    expected = (
        "struct<depot_code:string,temperature_c:double,device:struct<model:string>>"
    )
    assert f"ReadSchema: {expected}" in plan_of(statistics.temperature_spreads)


def test_null_filters_are_pushed_down(plan_of):
    assert "PushedFilters: [Or(IsNull(email),IsNull(created_at))]" in plan_of(
        rows.missing_values
    )


def test_failure_samples_are_limited_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(suites.list_failure_samples)
    )
