"""Tests for user-defined rules, from validation to the gold log. All contacts and malicious rules are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from assayer import Run, isolation
from assayer.plans.gold import (
    COVERAGE_LOG,
    DASHBOARD_TABLE,
    GOLD_LOG,
    log_user_rules,
    refresh_reports,
)
from assayer.user_rules.conditions import USER_RULE_SCHEMA, apply_user_rules
from assayer.user_rules.guard import validate_rules
from tests.comparison import assert_rows_equal


@pytest.fixture
def tables(make_table):
    orders = [
        (1, -5.0, "a@b.example", "7"),
        (1, -5.0, "a@b.example", "7"),
        (2, 9.0, None, "n/a"),
    ]
    return [
        make_table(
            "id bigint, Amount double, email string, code string", orders, "orders"
        ),
        make_table(
            "id bigint, email string, code string",
            [(7, "c@d.example", "8")],
            "customers",
        ),
    ]


@pytest.fixture
def make_rules(make_table):
    def make(rules):
        return make_table(
            USER_RULE_SCHEMA, [(i, rule, "name", "why") for i, rule in enumerate(rules)]
        ).frame

    return make


@pytest.fixture
def silver(lake, tables):
    for table in tables:
        lake.silver.overwrite(table.name, table.frame)
    return lake.silver


def test_validate_rules_returns_expected_verdicts(tables, make_rules):
    expected = {
        None: "empty",
        " \n": "empty",
        "id = 1; drop table orders": "forbidden",
        "id = 1 -- note": "forbidden",
        "id IN (SELECT 1)": "forbidden",
        "id > 0 GROUP\n BY id": "forbidden",
        'code = "\'" OR id IN (SELECT 1) OR code = "\'"': "forbidden",
        "'email' = 'id' OR valid_id = 1": "no_column",
        "amount > id": "two_columns",
        "length(email) <> 2 * id": "two_columns",
        "1 < 2 AND amount BETWEEN 0 AND id": "two_columns",
        "email LIKE '%select; it''s -- from%'": "accepted",
        "amount BETWEEN 0 AND 5 AND id = 1": "accepted",
        "0 > amount OR email IS NULL": "accepted",
        "amount + id > 3": "accepted",
        "amount <": "accepted",
        "if(amount > 100, id < 1, false)": "accepted",
        "coalesce(amount < 0, id < 0)": "accepted",
        "CASE WHEN code = 'x' THEN amount ELSE id END > 5": "accepted",
        "amount BETWEEN if(1 < 2 AND true, 0, 1) AND 5 AND id = 1": "accepted",
        "CASE WHEN code = 'EUR' THEN amount ELSE 0 END > id": "two_columns",
        "CASE code WHEN 'x' THEN true WHEN email THEN false END": "two_columns",
        "greatest(amount, 0) > least(1, abs((id)))": "two_columns",
        "if(code IN ('x', email), true, false)": "two_columns",
        "amount > (id": "two_columns",
    }
    assert_rows_equal(
        validate_rules(make_rules(expected), tables).select("rule", "verdict"),
        expected.items(),
    )


def test_rule_applies_only_to_tables_with_all_required_columns(tables, make_rules):
    validated_df = validate_rules(
        make_rules(["EMAIL = 'amount' OR email = ''", "email IS NULL AND amount > 0"]),
        tables,
    )
    expected = [(["email"], ["customers", "orders"]), (["amount", "email"], ["orders"])]
    assert_rows_equal(
        validated_df.select("required_columns", "eligible_tables"), expected
    )


def test_findings_are_logged_per_row_and_column(lake, silver, make_rules):
    log_df = log_user_rules(
        silver, lake.gold, make_rules(["amount < 0", "code = 'n/a' AND email IS NULL"])
    )
    assert_rows_equal(
        log_df.select(
            "Table", "Column", "Status", "Failure_Type", "Failed_Row_ID", "Failed_Value"
        ),
        [
            *[("orders", "Amount", "Failed", "Rule Failed", "1", "-5.0")] * 2,
            ("orders", "email", "Failed", "Rule Failed", "2", None),
            ("orders", "code", "Failed", "Rule Failed", "2", "n/a"),
            ("customers", "email", "Passed", None, None, None),
        ],
    )
    assert (
        log_df.select("Rule", "Execution_ID", "Run_Timestamp").distinct().count() == 2
    )
    assert log_df.select("Execution_ID").distinct().count() == 2


def test_rule_error_on_one_table_does_not_affect_other_tables(lake, silver, make_rules):
    rules = [
        "code > 7",
        "id = 2",
        "amount <",
        "id IN (FROM t)",
        "reflect('java.lang.Math', 'abs', id) = '1'",
    ]
    log_df = log_user_rules(silver, lake.gold, make_rules(rules))
    expected = [
        ("code > 7", "customers"),
        ("id = 2", "customers"),
        ("id = 2", "orders"),
    ]
    assert_rows_equal(log_df.select("Rule", "Table"), expected)
    assert_rows_equal(
        lake.gold.read(COVERAGE_LOG)
        .filter("status IN ('Error', 'Skipped')")
        .select("rule_id", "table_name", "status"),
        [
            (0, "orders", "Error"),
            (2, "orders", "Error"),
            (3, None, "Skipped"),
            (4, None, "Skipped"),
        ],
    )


def test_double_quoted_text_is_evaluated_as_string_literal(lake, silver, make_rules):
    log_df = log_user_rules(silver, lake.gold, make_rules(['code = "amount; select"']))
    assert_rows_equal(
        log_df.select("Table", "Status"),
        [("orders", "Passed"), ("customers", "Passed")],
    )


def test_logging_retains_history_and_is_idempotent_per_run(
    spark, lake, silver, make_rules
):
    spark.range(1).selectExpr("-1 AS amount").createOrReplaceTempView(
        "not_a_silver_table"
    )
    rules_df, run = make_rules(["amount < 0"]), Run()
    for attempt in (run, run, Run()):
        assert log_user_rules(silver, lake.gold, rules_df, run=attempt).count() == 2
    assert lake.gold.read(GOLD_LOG).count() == 4


def test_does_not_read_files_from_previous_runs(lake, silver, make_rules):
    rules_df = make_rules(["amount < 0"])
    for _ in range(3):
        log_user_rules(silver, lake.gold, rules_df)
    refresh_reports(lake)
    # Corrupt the existing files so that any attempt to read them fails.
    for path in (
        lake.gold.read(GOLD_LOG).inputFiles()
        + lake.validation.read(DASHBOARD_TABLE).inputFiles()
    ):
        Path(urlparse(path).path).write_text("unreadable")

    assert log_user_rules(silver, lake.gold, rules_df).count() == 2
    assert refresh_reports(lake).groupBy().sum("checks", "failing_rows").first() == (
        4,
        4,
    )


def test_large_rule_sets_are_processed_in_batches(tables, make_rules, monkeypatch):
    monkeypatch.setattr(isolation, "ITEMS_PER_SCAN", 2)
    coverage_df = apply_user_rules(
        make_rules([f"amount < {limit}" for limit in (-9, 0, 5, 10, 20)]), tables
    ).coverage()
    assert_rows_equal(
        coverage_df.select("rule_id", "failing_rows"), enumerate([0, 2, 2, 3, 3])
    )
