"""Tests for the pass and fail cases of every catalog rule, and for error isolation between specs."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import rand

from assayer import Run, Table
from assayer.rules import catalog
from assayer.rules.contracts import check_contract, read_contract_file
from assayer.rules.frequencies import check_most_common_values
from assayer.rules.lists import ApprovedValues
from assayer.rules.records import error_records, failed_records, passed_records
from assayer.rules.rows import failing_rows
from assayer.rules.sequences import find_order_violations
from assayer.rules.specs import RuleSpec
from assayer.rules.suite import run_suite
from assayer.rules.two_samples import bootstrapped_ks_test
from tests.comparison import assert_rows_equal

SCHEMA = (
    "id bigint, `kg.net` double, falling int, code string, `select` string, day string"
)
ROWS = [
    (
        i,
        100.0 if i == 5 else 2.0,
        -i,
        "B" if i % 4 == 0 else "A",
        "zzz" if i < 12 else None,
        "2024-02-29",
    )
    for i in range(20)
]

# Per rule: passing (column, parameters), failing (column, parameters), expected failure type and failing row count.
CASES = {
    catalog.EXISTS: (("id", {}), ("ID", {}), "Schema", None),
    catalog.NOT_NULL: (
        ("select", {"mostly": 0.6}),
        ("select", {"mostly": 0.61}),
        "RowLevel",
        8,
    ),
    catalog.UNIQUE: (("id", {}), ("kg.net", {}), "RowLevel", 19),
    catalog.UNIQUE_PROPORTION: (
        ("id", {"min_value": 1}),
        ("code", {"min_value": 0.11}),
        "Aggregate",
        None,
    ),
    catalog.DISTINCT_IN_SET: (("code", {}), ("select", {}), "RowLevel", 12),
    catalog.IN_TYPE_LIST: (
        ("id", {"argument": "int, LongType"}),
        ("id", {}),
        "TypeMismatch",
        None,
    ),
    catalog.IN_SET: (("code", {}), ("select", {}), "RowLevel", 12),
    catalog.MOST_COMMON_IN_SET: (("code", {}), ("select", {}), "Aggregate", None),
    catalog.LENGTH_BETWEEN: (
        ("select", {"max_value": 3}),
        ("select", {"max_value": 2}),
        "RowLevel",
        12,
    ),
    catalog.BETWEEN: (
        ("kg.net", {"max_value": 100}),
        ("kg.net", {"max_value": 99}),
        "RowLevel",
        1,
    ),
    catalog.MIN_BETWEEN: (
        ("kg.net", {"min_value": 2}),
        ("kg.net", {"min_value": 3}),
        "Aggregate",
        None,
    ),
    catalog.MAX_BETWEEN: (
        ("id", {"max_value": 19}),
        ("id", {"max_value": 18}),
        "Aggregate",
        None,
    ),
    catalog.MEAN_BETWEEN: (
        ("id", {"min_value": 9.5}),
        ("id", {"min_value": 9.6}),
        "Aggregate",
        None,
    ),
    catalog.SUM_BETWEEN: (
        ("id", {"max_value": 190}),
        ("id", {"max_value": 189}),
        "Aggregate",
        None,
    ),
    catalog.QUANTILE_BETWEEN: (
        ("id", {"argument": "0.25", "max_value": 4.75}),
        ("id", {"argument": "0.26", "max_value": 4.75}),
        "Aggregate",
        None,
    ),
    catalog.STDEV_BETWEEN: (
        ("id", {"min_value": 5.9}),
        ("id", {"min_value": 6}),
        "Aggregate",
        None,
    ),
    catalog.MATCHES: (
        ("code", {"argument": "^[AB]$"}),
        ("code", {"argument": "A"}),
        "RowLevel",
        5,
    ),
    catalog.NOT_MATCHES: (
        ("code", {"argument": "z"}),
        ("select", {"argument": "z"}),
        "RowLevel",
        12,
    ),
    catalog.DATE_PARSEABLE: (
        ("day", {}),
        ("day", {"argument": "yyyy-dd-MM"}),
        "RowLevel",
        20,
    ),
    catalog.Z_SCORE: (
        ("id", {"max_value": 3}),
        ("kg.net", {"max_value": 3}),
        "RowLevel",
        1,
    ),
    catalog.KL_DIVERGENCE: (
        ("code", {"max_value": 0.131}),
        ("code", {"max_value": 0.13}),
        "Aggregate",
        None,
    ),
    catalog.KS_TEST: (
        ("id", {"argument": "things.id", "min_value": 0.05}),
        ("id", {"argument": "things.falling", "min_value": 0.05}),
        "Aggregate",
        None,
    ),
    catalog.INCREASING: (
        ("day", {"argument": "id"}),
        ("kg.net", {"argument": "id"}),
        "RowLevel",
        1,
    ),
    catalog.DECREASING: (
        ("falling", {"argument": "id"}),
        ("code", {"argument": "id"}),
        "RowLevel",
        4,
    ),
}


@pytest.fixture
def approved(make_table):
    entries = [
        ("code", "A", 0.5),
        ("code", "B", 0.5),
        ("code", None, None),
        ("select", "other", None),
    ]
    schema = "table_name string, column_name string, approved_value string, expected_share double"
    return ApprovedValues(
        make_table(schema, [("things", *entry) for entry in entries]).frame
    )


def make_numbered_specs(*entries) -> list[RuleSpec]:
    return [
        RuleSpec(spec_id, "things", column, getattr(rule, "name", rule), **parameters)
        for spec_id, (rule, column, parameters) in enumerate(entries)
    ]


def test_every_rule_can_pass_and_fail(spark, make_table, approved):
    assert set(CASES) == set(catalog.CATALOG.values())
    specs = make_numbered_specs(
        *[(rule, *spec_args) for rule, case in CASES.items() for spec_args in case[:2]]
    )
    result = run_suite(spark, [make_table(SCHEMA, ROWS)], specs, approved)

    findings = [result.findings[spec] for spec in specs]
    outcomes = {
        rule: (passing.failure_type, failing.failure_type, failing.failure_count)
        for rule, passing, failing in zip(
            CASES, findings[::2], findings[1::2], strict=True
        )
    }
    assert outcomes == {rule: (None, *case[2:]) for rule, case in CASES.items()}

    run = Run()
    assert passed_records(result, run).count() == 24
    assert failed_records(result, run).count() == sum(
        case[3] or 0 for case in CASES.values()
    )
    assert error_records(result, run).count() == sum(
        case[3] is None for case in CASES.values()
    )
    expected = [
        (spec.spec_id, finding.failure_count)
        for spec, finding in result.findings.items()
        if finding.failure_count
    ]
    assert_rows_equal(result.violations().groupBy("spec_id").count(), expected)


def test_invalid_specs_fail_in_isolation_with_error_details(
    spark, make_table, approved
):
    specs = make_numbered_specs(
        (catalog.MATCHES, "code", {"argument": "[AB]"}),
        (catalog.MATCHES, "code", {"argument": "(["}),
        (catalog.MATCHES, "code", {}),
        (catalog.BETWEEN, "code", {}),
        (catalog.IN_SET, "day", {}),
        (catalog.QUANTILE_BETWEEN, "id", {"argument": "NaN"}),
        (catalog.DATE_PARSEABLE, "day", {"argument": "jjjj"}),
        ("expect_a_miracle", "id", {}),
    )
    passing, *errors = run_suite(
        spark, [make_table(SCHEMA, ROWS)], specs, approved
    ).findings.values()
    assert (passing.failure_type, passing.checked_count) == (None, 20)
    assert [(finding.failure_type, bool(finding.detail)) for finding in errors] == [
        ("Error", True)
    ] * 7


def test_unreadable_column_fails_only_its_own_specs(spark):
    table = Table("things", spark.range(5).selectExpr("id", "1 / (id - 3) AS ratio"))
    specs = make_numbered_specs(
        *[(catalog.BETWEEN, column, {"min_value": 0}) for column in ("id", "ratio")]
    )
    assert [
        finding.failure_type
        for finding in run_suite(spark, [table], specs).findings.values()
    ] == [None, "Error"]


def test_statistics_with_too_few_finite_values_are_unknown(spark, make_table):
    specs = make_numbered_specs(
        (catalog.MEAN_BETWEEN, "none", {}), (catalog.STDEV_BETWEEN, "one", {})
    )
    result = run_suite(
        spark,
        [make_table("none double, one double", [(math.nan, 1.0), (None, math.inf)])],
        specs,
    )
    assert [finding.failure_type for finding in result.findings.values()] == [
        "Unknown",
        "Unknown",
    ]


def test_joined_and_inlined_approved_values_give_same_result(
    make_table, approved, as_if_large
):
    columns = make_table(SCHEMA, ROWS).columns("code", "select", "day")
    joined = ApprovedValues(approved.entries, inline_entries=1)
    assert_rows_equal(
        failing_rows(map(joined.check, columns)),
        failing_rows(map(approved.check, columns)),
    )


def test_custom_key_identifies_failing_rows(make_table, approved):
    table = replace(make_table(SCHEMA, ROWS[1:3]), key="falling")
    assert_rows_equal(
        failing_rows([approved.check(table.column("select"))]).select("row_key"),
        [(-1,), (-2,)],
    )


def test_all_tied_most_common_values_must_be_approved(spark, make_table):
    columns = make_table(
        "tied string, unused string",
        [(value, None) for value in ["a", "a", "", "", "b"]],
    ).columns()
    modes_df = check_most_common_values(
        columns, ApprovedValues.of(spark, {("things", "tied"): ["a", "never seen"]})
    )
    assert_rows_equal(
        modes_df,
        [
            (0, "a", 2, True, "Failed"),
            (0, "", 2, False, "Failed"),
            (1, None, 0, False, "Failed"),
        ],
    )


def test_strict_ordering_flags_equal_consecutive_values(make_table):
    table = make_table("id int, value int", [(1, 5), (2, 5), (3, 4), (4, 6)])
    for decreasing, expected in {False: [2, 3], True: [2, 4]}.items():
        violations_df = find_order_violations(
            table.column("value"),
            table.columns("id"),
            decreasing=decreasing,
            strictly=True,
        )
        assert_rows_equal(violations_df.select("row_key"), zip(expected))


def test_catalog_display_names_descriptions_and_templates_are_unique():
    for attribute in ("display_name", "description", "template"):
        assert (
            len({getattr(rule, attribute) for rule in catalog.CATALOG.values()} - {""})
            == 24
        )


def test_enrich_results_preserves_existing_text_and_marks_unknown_rules(make_table):
    schema = (
        "rule string, rule_display_name string, metric string, rule_description string"
    )
    results_df = make_table(
        schema, [(catalog.UNIQUE.name, "", None, None), ("x > 1", None, None, None)]
    ).frame
    expected = [
        (catalog.UNIQUE.name, "", "Uniqueness", catalog.UNIQUE.description),
        ("x > 1", "x > 1", "Other", ""),
    ]
    assert_rows_equal(catalog.enrich_results(results_df), expected)


@pytest.mark.parametrize(
    "document",
    [
        {"Things": {"ID": "BIGINT", "code": "int"}, "absent": ["id"]},
        [
            {"table_name": "Things", "column_name": "ID", "expected_type": "BIGINT"},
            {"table_name": "Things", "column_name": "code", "expected_type": "int"},
            {"table_name": "absent", "column_name": "id"},
        ],
    ],
)
def test_validates_schema_against_json_contract_file(
    spark, make_table, tmp_path, document
):
    (tmp_path / "contract.json").write_text(json.dumps(document, indent=1))
    result_df = check_contract(
        [make_table(SCHEMA, [])],
        read_contract_file(spark, str(tmp_path / "contract.json")),
    )
    expected = [("ID", None), ("code", "TypeMismatch"), ("id", "Schema")]
    assert_rows_equal(result_df.select("column_name", "failure_type"), expected)


def brute_force_p_value(first: np.ndarray, second: np.ndarray) -> float:
    pooled = np.sort(np.concatenate([first, second]))
    rng = np.random.default_rng(0)

    def ks_statistic(*samples: np.ndarray) -> float:
        first_cdf, second_cdf = (
            np.searchsorted(np.sort(sample), pooled, "right") / len(sample)
            for sample in samples
        )
        return np.abs(first_cdf - second_cdf).max()

    replicates = [
        ks_statistic(rng.choice(pooled, len(first)), rng.choice(pooled, len(second)))
        for _ in range(8000)
    ]
    return np.mean(np.array(replicates) >= ks_statistic(first, second) - 1e-12)


def test_bootstrapped_p_values_match_brute_force_resampling(make_table):
    rng = np.random.default_rng(5)
    groups = {
        "tiny": (np.array([1.0, 2.0]), np.array([2.0, 3.0, 4.0])),
        "tied": (
            rng.integers(0, 3, 80).astype(float),
            rng.integers(0, 3, 50).astype(float),
        ),
        "more values than slices": (rng.normal(0, 1, 2500), rng.normal(0.04, 1, 2500)),
    }
    rows = [
        (name, float(value), i == 0)
        for name, pair in groups.items()
        for i in (0, 1)
        for value in pair[i]
    ]
    samples_df = make_table(
        "name string, value double, is_baseline boolean",
        [*rows, ("one-sided", 1.0, True)],
    ).frame
    actual = dict(
        bootstrapped_ks_test(samples_df, ["name"]).select("name", "p_value").collect()
    )
    assert actual == dict(
        bootstrapped_ks_test(samples_df.orderBy(rand(1)), ["name"])
        .select("name", "p_value")
        .collect()
    )
    assert actual.pop("one-sided") is None
    expected = {name: brute_force_p_value(*pair) for name, pair in groups.items()}
    assert actual == pytest.approx(expected, abs=0.04)
    low_error_df = (
        bootstrapped_ks_test(samples_df, ["name"], error=0.01)
        .select("name", "p_value")
        .dropna()
    )
    assert dict(low_error_df.collect()) == pytest.approx(expected, abs=0.02)
