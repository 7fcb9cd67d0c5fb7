SELECT table_name, column_name, value AS rare_value, count(*) AS row_count, row_count / sum(row_count) OVER own AS share
FROM bronze_cells NATURAL LEFT JOIN bronze_columns
WHERE is_text OR column_name IN ('device.model', 'device.firmware')
GROUP BY table_name, column_name, value
WINDOW own AS (PARTITION BY table_name, column_name)
QUALIFY value IS NOT NULL AND 1000 * row_count < sum(row_count) OVER own
    AND count(value) OVER own <= 1000 AND 2 * count(value) OVER own < sum(row_count) OVER own
