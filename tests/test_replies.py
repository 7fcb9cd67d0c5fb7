"""Tests for parsing and applying LLM replies. All replies are synthetic."""

import json
from datetime import datetime

import pytest

from assayer.plans import gold, metadata
from assayer.plans.clean import clean_from_replies
from assayer.replies.proposals import parse_cleaning_proposals, parse_rule_proposals
from tests.comparison import assert_rows_equal


@pytest.fixture
def make_replies(make_table):
    """Return a factory that builds a replies DataFrame from (table, column, text) tuples, listed newest first."""

    def make(task: str, replies):
        schema = """reply_id bigint, task string, received_at timestamp_ntz,
                    table_name string, column_name string, reply string"""
        rows = [
            (i, task, datetime(2024, 1, 31 - i), *reply)
            for i, reply in enumerate(replies)
        ]
        return make_table(schema, rows).frame

    return make


@pytest.fixture
def catalog(make_table):
    columns = [(table, column, "INT") for table in "stuv" for column in ("Id", "qty")]
    return make_table(
        "table_name string, column_name string, data_type string", columns
    ).frame


def entries(field: str, *pairs: tuple[str, str]) -> str:
    return json.dumps([{"column_name": name, field: value} for name, value in pairs])


def test_type_check_uses_latest_reply_and_prefers_fenced_json(
    lake, catalog, make_replies
):
    types_json = entries(
        "inferred_data_type", ("ID", "Int"), ("id", "date"), ("invented", "int")
    )
    ignored_json = entries("inferred_data_type", ("ID", "string"))
    replies_df = make_replies(
        "schema",
        [
            ("s", None, f"Not {ignored_json} but\n```json\n{types_json}\n```"),
            ("t", None, types_json.replace('"', "'")),
            ("u", None, None),
            *[(table, None, ignored_json) for table in "stu"],
        ],
    )
    result_df = metadata.check_types_from_replies(catalog, replies_df, lake.metadata)
    assert_rows_equal(
        result_df, [("s", "Id", "INT", "int", True), ("s", "qty", "INT", None, False)]
    )
    assert metadata.check_types_from_replies(
        catalog, replies_df, lake.metadata, "t, u"
    ).isEmpty()


def test_ignores_invalid_labels_and_reports_unlabelled_tables(
    lake, catalog, make_replies
):
    payload = entries(
        "label",
        ("id", "foreign_key"),
        ("ID", "primary_key"),
        ("id", "pii"),
        ("qty", "Measure"),
    )
    replies_df = make_replies(
        "labels",
        [
            ("s", None, f"```json [] ``` or rather ```json\n{payload}"),
            ("t", None, f"See [1: {payload}"),
            ("u", None, "[]"),
        ],
    )
    assert_rows_equal(
        metadata.label_columns_from_replies(catalog, replies_df, lake.metadata),
        [("s", "Id", "primary_key")],
    )
    unlabelled = [("t", "unusable reply"), ("u", "no valid label"), ("v", "no reply")]
    assert_rows_equal(lake.metadata.read(metadata.UNLABELLED_TABLES), unlabelled)


def test_malformed_anomaly_reply_does_not_affect_others(lake, catalog, make_replies):
    replies_df = make_replies(
        "anomaly",
        [
            (
                "s",
                "Id",
                'Well: {"reason": "odd {x}", "severity": "high", "confidence_score": "0.5"} Bye.',
            ),
            ("s", "qty", '{"confidence_score": "very sure"}'),
            ("t", "Id", "} nothing to see {"),
            ("t", "qty", '{"reason": "a"} and {"reason": "b"}'),
            ("u", "Id", None),
            ("u", "Id", "{}"),
            ("u", "QTY", "{}"),
        ],
    )
    assert_rows_equal(
        metadata.detect_anomalies_from_replies(catalog, replies_df, lake.metadata).drop(
            "detected_at"
        ),
        [
            ("s", "Id", "odd {x}", "high", 0.5),
            ("s", "qty", None, None, 0.0),
            ("t", "Id", "No anomaly detected", "Low", 0.0),
        ],
    )


def test_parses_cleaning_proposals(make_replies):
    expected = {
        '```JSON\n{"cleaning_expression": " -a", "reason_if_skipped": "x"}```': (
            "Proposed",
            " -a",
            None,
            None,
        ),
        '{"cleaning_expression": "\\tNone", "description": "d", "reason_if_skipped": ""}': (
            "Skipped",
            None,
            None,
            "",
        ),
        '{"cleaning_expression": 5}': ("Skipped", None, None, "No AI response"),
        '{"cleaning_expression": "trim(a)"} Hope it helps.': (
            "Skipped",
            None,
            None,
            "No AI response",
        ),
    }
    proposals_df = parse_cleaning_proposals(
        make_replies("cleaning", [("s", "a", reply) for reply in expected])
    )
    assert [row[3:] for row in proposals_df.orderBy("reply_id").collect()] == list(
        expected.values()
    )


def test_parses_rule_proposals(make_replies):
    def build_reply(expression, rule="a < 0") -> str:
        fields = {"rule": rule, "rule_display_name": "", "rule_description": "d"}
        return json.dumps({**fields, "rule_expression": expression})

    expected = {
        build_reply("SELECT * FROM <table> WHERE a < 0"): "a < 0",
        build_reply(
            "select * from table where a < 0"
        ): "select * from table where a < 0",
        build_reply("a < 0", rule=1): None,
        f"```{build_reply('a < 0')}```": None,
    }
    proposals_df = parse_rule_proposals(
        make_replies("rule", [(None, None, text) for text in expected])
    ).orderBy("reply_id")
    actual = proposals_df.select("accepted", "where_clause").collect()
    assert actual == [(clause is not None, clause) for clause in expected.values()]


def test_cleaning_uses_latest_reply_even_if_unusable(lake, make_table, make_replies):
    lake.bronze.overwrite(
        "t", make_table("a string, b string, c string", [("x", "y", "z")]).frame
    )
    expressions = [
        ("a", 'upper(col("a"))'),
        ("a", "lit('older')"),
        ("b", None),
        ("b", "upper(b)"),
    ]
    replies = [
        ("t", name, expr and json.dumps({"cleaning_expression": expr}))
        for name, expr in expressions
    ]
    log_df = clean_from_replies(
        lake.bronze, lake.silver, lake.metadata, make_replies("cleaning", replies)
    )
    assert_rows_equal(lake.silver.read("t"), [("X", "y", "z")])
    expected = [
        ("a", 0, "Cleaned", 1),
        ("b", 2, "Skipped", None),
        ("c", None, "Skipped", None),
    ]
    assert_rows_equal(
        log_df.select("column_name", "proposal_id", "status", "changed_rows"), expected
    )


def test_applies_where_clause_only_if_rule_and_clause_are_both_valid(
    lake, make_table, make_replies
):
    def build_reply(rule: str, where: str) -> tuple:
        fields = {"rule_display_name": "name", "rule_description": "why"}
        return (
            None,
            None,
            json.dumps(
                {
                    "rule": rule,
                    **fields,
                    "rule_expression": f"SELECT * FROM table WHERE {where}",
                }
            ),
        )

    lake.silver.overwrite("t", make_table("id int, a int", [(1, -1), (2, 5)]).frame)
    cases = [
        ("a < 0", "id = 2"),
        ("a > 9", "a > 9"),
        ("a < 0", "a < id"),
        ("a < id", "a < 0"),
        ("a < 0", "a <"),
    ]
    replies_df = make_replies(
        "rule", [*(build_reply(*case) for case in cases), (None, None, "Sorry")]
    )
    log_df = gold.log_rule_replies(lake.silver, lake.gold, replies_df)
    expected = [
        (0, "a < 0", "a", "Failed", "2", "5"),
        (1, "a > 9", "a", "Passed", None, None),
    ]
    assert_rows_equal(
        log_df.select(
            "reply_id", "Rule", "Column", "Status", "Failed_Row_ID", "Failed_Value"
        ),
        expected,
    )
    assert_rows_equal(lake.gold.read(gold.GOLD_LOG), log_df.drop("reply_id"))
    reasons_df = lake.gold.read(gold.COVERAGE_LOG).selectExpr(
        "rule_id", "IF(status = 'Skipped', detail, status)"
    )
    assert_rows_equal(
        reasons_df,
        enumerate(
            [
                "Failed",
                "Passed",
                "two_columns",
                "two_columns",
                "Error",
                "unusable_reply",
            ]
        ),
    )
