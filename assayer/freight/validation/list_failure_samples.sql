WITH lists AS (
    SELECT table_name, column_name, list(approved_value) AS approved
    FROM approved_values NATURAL JOIN bronze_columns WHERE is_text AND approved_value IS NOT NULL GROUP BY ALL
), failures AS (
    SELECT table_name, column_name, row_key, value FROM bronze_cells NATURAL JOIN lists
    WHERE NOT list_contains(approved, value)
)
SELECT table_name, column_name, if(value IS NULL, 0, row_number() OVER (own ORDER BY row_key, value))::INT AS sample_no,
    if(value IS NULL, 'Passed', 'Failed') AS status, count(value) OVER own AS failure_count,
    row_key, value AS failed_value
FROM lists NATURAL LEFT JOIN failures
WINDOW own AS (PARTITION BY table_name, column_name)
QUALIFY sample_no <= 10
