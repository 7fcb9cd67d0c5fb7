WITH runs AS (
    SELECT table_name, rule, execution_id, max(run_timestamp) AS last_run,
        if(bool_or(status = 'Failed'), 'Failed', 'Passed') AS status
    FROM rule_log GROUP BY ALL
)
SELECT *, lead(status) OVER newest_first AS previous_status,
    (status = 'Failed' AND previous_status = 'Passed') IS TRUE AS regressed
FROM runs
WINDOW newest_first AS (PARTITION BY table_name, rule ORDER BY last_run DESC, execution_id DESC)
QUALIFY row_number() OVER newest_first = 1
