WITH plan AS (
    SELECT table_name, column_name, approved_value AS value,
        sum(expected_share) / sum(sum(expected_share)) OVER (PARTITION BY table_name, column_name) AS q
    FROM approved_values NATURAL JOIN bronze_columns
    WHERE is_text AND approved_value IS NOT NULL AND expected_share > 0 AND isfinite(expected_share)
    GROUP BY table_name, column_name, approved_value
), seen AS (
    SELECT table_name, column_name, value, count(*) AS n, n / sum(n) OVER (PARTITION BY table_name, column_name) AS p
    FROM bronze_cells WHERE value IS NOT NULL GROUP BY table_name, column_name, value
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
    coalesce(sum(n) FILTER (q IS NULL), 0)::BIGINT AS unplanned_rows,
    if(unplanned_rows = 0, sum(p * ln(p / q)), NULL) AS divergence, if(divergence < 0.05, 'Passed', 'Failed') AS status
FROM (SELECT DISTINCT table_name, column_name FROM plan) NATURAL LEFT JOIN seen NATURAL LEFT JOIN plan
GROUP BY table_name, column_name
