"""Compute the expected results of each configured spec in DuckDB, independently of the library's rules."""

import math

# Expected failure types of the intentionally invalid specs, keyed by spec ID.
INVALID_SPEC_FAILURE_TYPES = {
    **dict.fromkeys([5, 6, 33, 43], "Schema"),
    **dict.fromkeys([10, 15, 21, 30, 38, 54], "Error"),
}

# Violation predicates for a value x, and aggregates over the finite values, keyed by rule name suffix.
VIOLATION_CONDITIONS = {
    "values_to_not_be_null": "x IS NULL",
    "values_to_be_in_set": "x NOT IN (SELECT approved_value FROM list)",
    "distinct_values_to_be_in_set": "x NOT IN (SELECT approved_value FROM list)",
    "values_to_be_between": "x NOT BETWEEN {low} AND {high}",
    "value_lengths_to_be_between": "length(x) NOT BETWEEN {low} AND {high}",
    "values_to_match_regex": "NOT regexp_matches(x, '{argument}')",
    "values_to_not_match_regex": "regexp_matches(x, '{argument}')",
    "values_to_be_unique": "count(*) OVER (PARTITION BY x) > 1",
    "values_to_be_dateutil_parseable": "try_cast(x AS DATE)::TEXT IS DISTINCT FROM x",
    "values_to_be_increasing": "x < lag(x) OVER (ORDER BY {argument}, x)",
    "values_to_be_decreasing": "x > lag(x) OVER (ORDER BY {argument}, x DESC)",
    "value_z_scores_to_be_less_than": "abs(x - avg(x) OVER ()) / stddev_samp(x) OVER () >= {high}",
    "to_exist": "false",
}
STATISTICS = {
    "min_to_be_between": "min(x) FILTER (isfinite(x))",
    "max_to_be_between": "max(x) FILTER (isfinite(x))",
    "mean_to_be_between": "avg(x) FILTER (isfinite(x))",
    "sum_to_be_between": "sum(x) FILTER (isfinite(x))",
    "stdev_to_be_between": "stddev_samp(x) FILTER (isfinite(x))",
    "quantile_values_to_be_between": "quantile_cont(x, {argument}) FILTER (isfinite(x))",
    "proportion_of_unique_values_to_be_between": "count(DISTINCT x) / count(*)",
}
PASS_QUERIES = {
    **{
        name: f"SELECT {sql} BETWEEN {{low}} AND {{high}} FROM cells"
        for name, sql in STATISTICS.items()
    },
    "most_common_value_to_be_in_set": "SELECT (SELECT mode(x) FROM cells) IN (SELECT approved_value FROM list)",
    "kl_divergence_to_be_less_than": """
        SELECT sum(coalesce(share * ln(share / expected_share), 'inf')) < {high}
        FROM (SELECT x, count(*) / sum(count(*)) OVER () AS share FROM cells WHERE x NOTNULL GROUP BY x)
        LEFT JOIN list ON x = approved_value
    """,
    # For large samples, a p-value above 0.05 corresponds to a KS statistic below this critical value.
    "bootstrapped_ks_test_p_value_to_be_greater_than": """
        SELECT max(gap) < 1.358 * sqrt(1 / sum(own) + 1 / sum(1 - own)) FROM (
            SELECT own, abs(sum(own) OVER upto / sum(own) OVER () - sum(1 - own) OVER upto / sum(1 - own) OVER ()) gap
            FROM (SELECT x, 1 AS own FROM cells UNION ALL SELECT {argument}, 0 FROM {other}) WHERE isfinite(x)
            WINDOW upto AS (ORDER BY x)
        )
    """,
}


def expected_outcomes(spec, sql) -> list[tuple]:
    """Return the failure type and row ID of each validation record that the spec should produce."""
    if spec.spec_id in INVALID_SPEC_FAILURE_TYPES:
        return [(INVALID_SPEC_FAILURE_TYPES[spec.spec_id], "N/A")]

    def run_query(statement: str) -> list[tuple]:
        low = -math.inf if spec.min_value is None else spec.min_value
        high = spec.max_value
        bounds = {
            "low": f"'{low}'::DOUBLE",
            "high": f"'{math.inf if high is None else high}'::DOUBLE",
        }
        ctes = f"""
            WITH cells AS (SELECT #1::TEXT AS row_id, {spec.column_name} AS x, * FROM {spec.table_name}),
            list AS (FROM approved_values WHERE approved_value NOTNULL
                     AND table_name = '{spec.table_name}' AND column_name = '{spec.column_name}')
        """
        return sql(
            ctes
            + statement.format(
                argument=spec.argument, other=spec.table_names[-1], **bounds
            )
        )

    rule = spec.rule.removeprefix("expect_column_")
    pass_outcome = [(None, None)]
    if rule == "values_to_be_in_type_list":
        ((column_type,),) = run_query("SELECT lower(typeof(x)) FROM cells LIMIT 1")
        return (
            pass_outcome
            if column_type in spec.argument.split(",")
            else [("TypeMismatch", "Aggregate")]
        )
    if rule in PASS_QUERIES:
        return (
            pass_outcome
            if run_query(PASS_QUERIES[rule])[0][0]
            else [("Aggregate", "Aggregate")]
        )
    checked_rows = run_query(
        f"SELECT row_id, {VIOLATION_CONDITIONS[rule]} FROM cells WHERE x NOTNULL OR {rule == 'values_to_not_be_null'}"
    )
    failures = [
        ("RowLevel", row_id) for row_id, is_violation in checked_rows if is_violation
    ]
    return (
        failures
        if failures and 1 - len(failures) / len(checked_rows) < (spec.mostly or 1)
        else pass_outcome
    )
