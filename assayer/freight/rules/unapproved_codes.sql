WITH lists AS (
    SELECT table_name, column_name, list(approved_value) AS approved
    FROM approved_values WHERE approved_value IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, value AS failed_value, count(*) AS row_count, min(row_key) AS first_row_key
FROM bronze_cells NATURAL JOIN bronze_columns NATURAL JOIN lists
WHERE is_text AND NOT list_contains(approved, value)
GROUP BY ALL
