"""Check the invariants of freight queries that have no exact SQL equivalent."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from assayer.freight.cleaning import numbers, tables, texts
from assayer.freight.data import BRONZE_TABLES, FreightData
from assayer.freight.equivalents import load_equivalent_sql
from assayer.freight.profiling import anomalies, columns
from assayer.freight.replies import verdicts
from assayer.freight.rules import statistics
from assayer.freight.validation import suites, user_rules
from assayer.rules.specs import RuleSpec
from assayer.tables import group_by_key
from tests.comparison import assert_rows_equal, run_sql
from tests.freight.catalog_in_sql import expected_outcomes


@pytest.fixture
def sql(odd_dir):
    return lambda statement: run_sql(statement, odd_dir)[1]


@pytest.fixture
def counts(sql):
    """Return the exact value, null and distinct counts of each bronze column."""
    return {
        row[:2]: row[2:5] for row in sql(load_equivalent_sql(columns.column_profiles))
    }


def test_approximate_percentiles_are_within_rank_error(spark, odd_dir, sql):
    weights_by_customer = dict(
        sql(
            "SELECT customer_id, list(weight_kg) FROM parcel_scans WHERE isfinite(weight_kg) GROUP BY ALL"
        )
    )
    percentiles = statistics.customer_weight_percentiles(spark, odd_dir).collect()
    assert len(percentiles) == 3 * len(weights_by_customer)
    for row in percentiles:
        weights, quantile = weights_by_customer[row.customer_id], row.percentile / 100
        assert row.value_count == len(weights) and row.observed in weights
        assert (
            sum(weight < row.observed for weight in weights)
            <= (quantile + 0.002) * len(weights) + 1
        )
        assert (
            sum(weight <= row.observed for weight in weights)
            >= (quantile - 0.002) * len(weights) - 1
        )


def test_estimated_profiles_are_within_tolerance(spark, odd_dir, counts):
    for row in (
        columns.estimated_profiles(spark, odd_dir)
        .filter("table_name != 'lineitem'")
        .collect()
    ):
        value_count, null_count, distinct_count = counts[row[:2]]
        assert row[2:] == (
            value_count,
            null_count,
            pytest.approx(distinct_count, rel=0.05, abs=2),
        )


def test_example_values_returns_up_to_three_distinct_values_per_column(
    spark, odd_dir, counts
):
    examples = defaultdict(set)
    for row in columns.example_values(spark, odd_dir).collect():
        examples[row[:2]].add(row.sample_value)
    expected = {
        key: min(stats[2], 3)
        for key, stats in counts.items()
        if stats[2] and "." not in key[1]
    }
    assert {key: len(values) for key, values in examples.items()} == expected


def test_random_rows_are_sampled_from_source_tables(spark, data_dir):
    sampled_rows = anomalies.random_rows(spark, data_dir).collect()
    for table in BRONZE_TABLES:
        source_keys = Counter(
            key for (key,) in run_sql(f"SELECT #1 FROM {table}", data_dir)[1]
        )
        sampled_keys = Counter(
            row.row_key for row in sampled_rows if row.table_name == table
        )
        assert sampled_keys <= source_keys
        assert (
            abs(sampled_keys.total() - source_keys.total() / 100)
            <= 5 * math.sqrt(source_keys.total() / 100) + 1
        )


def test_sampled_missing_rates_are_within_tolerance(spark, data_dir):
    _, (missing_rates,) = run_sql(
        "SELECT avg((coalesce(trim(COLUMNS(*)::TEXT), '') = '')::INT) FROM parcel_scans",
        data_dir,
    )
    estimates = (
        anomalies.sampled_gaps(spark, data_dir)
        .filter("table_name = 'parcel_scans'")
        .collect()
    )
    for row, rate in zip(estimates, missing_rates, strict=True):
        tolerance = (
            5 * math.sqrt(rate * (1 - rate) / row.sample_rows) + 5 / row.sample_rows
        )
        assert row.missing_share == pytest.approx(rate, abs=tolerance)


def test_cleaning_log_reports_pre_and_post_counts(spark, odd_dir, sql, counts):
    log = tables.silver_cleaning_log(spark, odd_dir).collect()
    assert {row.column_name for row in log if row.status == "Failed"} == {
        "city",
        "country_code",
        "remarks",
    }
    for row in log:
        value_count, null_count, distinct_count = counts[row[:2]]
        assert (row.pre_count, row.pre_nulls) == (
            value_count,
            null_count,
        ) and distinct_count in (row.pre_distinct, None)
    expected_counts = sql(
        """SELECT count(status), count(DISTINCT status), count_if(status IS NULL)
           FROM (SELECT upper(trim(status, ' ')) AS status FROM parcel_scans)"""
    )
    assert_rows_equal(
        [row[7:10] for row in log if row[:2] == ("parcel_scans", "status")],
        expected_counts,
    )


def test_profile_based_cleaning_matches_proposed_change_counts(spark, odd_dir, sql):
    proposals = {
        row[:2]: row[2:]
        for row in sql(load_equivalent_sql(tables.proposed_cleaning))
        if row[2] != "none"
    }
    # Approved codes are uppercase, so they must not be lowercased like other text.
    for table, column in sql(
        "SELECT DISTINCT table_name, column_name FROM approved_values"
    ):
        if proposals.get((table, column), [None])[0] == "lower_trim":
            ((row_count,),) = sql(
                f"SELECT count_if({column} != upper(trim({column}, ' '))) FROM {table}"
            )
            proposals[table, column] = ("upper_trim", row_count)
    log = {row[:2]: row for row in tables.self_cleaning_log(spark, odd_dir).collect()}
    assert {key: row.status for key, row in log.items()} == dict.fromkeys(
        proposals, "Cleaned"
    )
    assert all(
        log[key].changed_rows == row_count
        for key, (action, row_count) in proposals.items()
        if action != "to_date"
    )


def test_proposed_expressions_are_valid_spark_sql(spark, odd_dir):
    proposals = (
        tables.proposed_cleaning(spark, odd_dir).filter("action != 'none'").collect()
    )
    for table in FreightData(spark, odd_dir).bronze():
        expressions = [
            row.cleaning_expression for row in proposals if row.table_name == table.name
        ]
        assert (
            len(table.frame.selectExpr(*expressions).toArrow()) == table.frame.count()
        )


def test_cleaning_gains_report_fixed_and_introduced_failures(spark, odd_dir, sql):
    gains_df = tables.cleaning_gains(spark, odd_dir).filter("column_name = 'amount'")
    ((null_count, negative_count, above_max_count),) = sql(
        "SELECT count_if(amount IS NULL), count_if(amount < 0), count_if(amount > 5000) FROM freight_orders"
    )
    expected = [
        (null_count, null_count + negative_count),
        (negative_count + above_max_count, above_max_count),
    ]
    assert_rows_equal(gains_df.select("failures_before", "failures_after"), expected)


def test_prompts_include_exact_column_profiles(spark, odd_dir, counts):
    prompts = verdicts.questions_on_bronze(spark, odd_dir).collect()
    assert Counter(row.task for row in prompts) == {
        "schema": 3,
        "labels": 3,
        "anomaly": 45,
        "cleaning": 45,
    }
    for row in prompts:
        payload = json.loads(row.request.partition("\n")[2])
        assert payload["table_name"] == row.table_name
        if row.column_name:
            value_count, null_count, distinct_count = counts[row[1:3]]
            assert (payload["value_count"], payload["null_count"]) == (
                value_count,
                null_count,
            )
            assert distinct_count == payload["distinct_count"] or row.column_name in (
                "device",
                "flags",
            )


def test_anomaly_prompts_sample_complete_source_rows(spark, data_dir):
    def to_json_value(value):
        if isinstance(value, datetime):
            return value.isoformat(timespec="microseconds")
        if isinstance(value, float | Decimal):
            return float(value) if math.isfinite(value) else json.dumps(value)
        return value

    prompts = verdicts.sampled_anomaly_questions(spark, data_dir).collect()
    for table in BRONZE_TABLES:
        names, rows = run_sql(f"FROM {table}", data_dir)
        prompts_by_column = {
            row.column_name: row for row in prompts if row.table_name == table
        }
        sample = list(
            zip(
                *[
                    [
                        cell[name]
                        for cell in json.loads(prompts_by_column[name].sample_json)
                    ]
                    for name in names
                ],
                strict=True,
            )
        )
        assert Counter(map(json.dumps, sample)) <= Counter(
            json.dumps(list(map(to_json_value, row))) for row in rows
        )
        assert abs(len(sample) - len(rows) / 100) <= 5 * math.sqrt(len(rows) / 100) + 1
        for row in prompts_by_column.values():
            assert (row.table_rows, row.sample_rows) == (len(rows), len(sample))
            assert all(
                part in row.request
                for part in (row.column_name, row.data_type, row.sample_json)
            )


def test_cleaning_responses_are_applied_to_silver_tables(spark, odd_dir, sql):
    log = {
        row[:2]: row for row in tables.replied_cleaning_log(spark, odd_dir).collect()
    }
    failed_columns = {name for (_, name), row in log.items() if row.status == "Failed"}
    assert failed_columns >= {
        "contact_name",
        "credit_limit",
        "device",
        "is_insured",
        "note",
        "remaining_km",
    }
    ((null_count, row_count),) = sql(
        "SELECT count_if(distance_km IS NULL), count(*) FROM freight_orders"
    )
    distance_log = log["freight_orders", "distance_km"]
    assert (
        distance_log.changed_rows,
        distance_log.post_count,
        distance_log.post_nulls,
    ) == (null_count, row_count, 0)


def test_dry_run_covers_every_user_rule(spark, odd_dir, sql):
    rules = dict(sql("SELECT rule_id, rule FROM user_rules"))
    coverage_df = user_rules.user_rule_coverage(spark, odd_dir)
    assert {row.rule_id for row in coverage_df.collect()} == set(rules)
    for row in coverage_df.filter("detail IS NULL").collect():
        assert [(row.failing_rows,)] == sql(
            f"SELECT count(*) FROM {row.table_name} WHERE {rules[row.rule_id]}"
        )


def test_user_rules_flag_rows_matching_their_predicates(spark, odd_dir, sql):
    failed_row_ids = defaultdict(list)
    for record in user_rules.user_rule_records(spark, odd_dir).collect():
        failed_row_ids[record.Rule, record.Table, record.Column].append(
            (record.Failed_Row_ID,)
        )
    assert len({rule for rule, _, _ in failed_row_ids}) == 10
    for (rule, table, _), row_ids in failed_row_ids.items():
        assert_rows_equal(
            row_ids, sql(f"SELECT #1::TEXT FROM {table} WHERE {rule}") or [(None,)]
        )


def test_natural_language_rules_match_intended_predicates(spark, odd_dir, sql):
    expected_predicates = {
        "Temperatures must be negative.": ("parcel_scans", "temperature_c >= 0"),
        "The note must be empty.": ("parcel_scans", "trim(note) <> ''"),
        "Find orders where the email is not missing.": (
            "freight_orders",
            "trim(email) <> ''",
        ),
        "The currency must be EUR, PLN or CZK.": (
            "freight_orders",
            "currency NOT IN ('EUR', 'PLN', 'CZK')",
        ),
        "Amounts must be below 2 million.": ("freight_orders", "amount >= 2000000"),
        "The remaining distance cannot be negative.": (
            "parcel_scans",
            "remaining_km < 0",
        ),
    }
    rows = user_rules.rules_in_plain_words(spark, odd_dir).collect()
    translated = {row.sentence: row for row in rows if row.status == "translated"}
    assert len(rows) == len(
        sql(
            "SELECT request_id FROM rule_requests UNION ALL SELECT rule_id FROM user_rules"
        )
    )
    assert len(translated) >= 50 and all(
        row.checked_tables for row in translated.values()
    )
    for sentence, (table, condition) in expected_predicates.items():
        assert translated[sentence][-2:] == (
            table,
            *sql(f"SELECT count(*) FROM {table} WHERE {condition}")[0],
        )


def test_configured_suite_covers_every_spec(spark, odd_dir, sql):
    records_df = suites.configured_validation(spark, odd_dir)
    configured_rules = sql("SELECT table_name, column_name, rule FROM rule_specs")
    assert_rows_equal(
        records_df.select("Table", "Column", "Rule").distinct(), configured_rules
    )
    assert records_df.select("Execution_ID").distinct().count() == 1
    assert records_df.filter("Failure_Type = 'Error'").count() == 6

    records_by_spec = group_by_key(
        records_df.collect(), lambda record: (record.Table, record.Column, record.Rule)
    )
    names, specs = run_sql("FROM rule_specs", odd_dir)
    for spec in (RuleSpec(**dict(zip(names, row))) for row in specs):
        spec_records = records_by_spec[spec.table_name, spec.column_name, spec.rule]
        outcomes = [(row.Failure_Type, row.Failed_Row_ID) for row in spec_records]
        assert Counter(outcomes) == Counter(expected_outcomes(spec, sql)), spec


@pytest.mark.parametrize(
    "query",
    [
        statistics.customer_weight_percentiles,
        columns.example_values,
        columns.learned_roles,
        columns.learned_types,
        anomalies.random_rows,
        anomalies.sampled_gaps,
        numbers.imputed_amounts,
        numbers.scored_orders,
        tables.silver_cleaning_log,
        tables.replied_cleaning_log,
        verdicts.sampled_anomaly_questions,
        texts.town_spellings,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
