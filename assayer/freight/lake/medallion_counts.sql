WITH statuses AS (
    SELECT table_name, row_key, value, upper(trim(value, ' ')) AS cleaned, EXISTS (
        FROM approved_values AS entry
        WHERE entry.table_name = own.table_name AND entry.column_name = 'status' AND entry.approved_value = value
    ) AS is_approved
    FROM bronze_columns AS own NATURAL LEFT JOIN bronze_cells WHERE column_name = 'status'
)
SELECT table_name, count(row_key) AS bronze_rows, count(value) FILTER (NOT is_approved) AS validation_failures,
    count(row_key) AS silver_rows, count(*) FILTER (cleaned != value) AS cleaned_values,
    count(row_key) FILTER (cleaned IS NULL OR cleaned = '') AS gold_failures
FROM statuses GROUP BY table_name
