WITH checks AS (
    SELECT table_name, left(max(run_timestamp), 7) AS run_month, bool_or(status = 'Failed') AS failed,
        bool_or(failure_type IN ('Error', 'Unknown')) AS erred,
        count(DISTINCT failed_row_id) FILTER (failure_type IN ('RowLevel', 'Rule Failed')) AS failing
    FROM rule_log GROUP BY execution_id, table_name, rule
)
SELECT table_name, run_month, count(*) AS checks, count(*) FILTER (NOT failed) AS passed_checks,
    count(*) FILTER (erred) AS error_checks, sum(failing)::BIGINT AS failing_rows, passed_checks / count(*) AS pass_rate
FROM checks GROUP BY table_name, run_month
