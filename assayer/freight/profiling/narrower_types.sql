WITH cells AS (
    SELECT table_name, column_name, value FROM bronze_cells
    UNION ALL SELECT 'orders', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM orders) ON COLUMNS(*))
    UNION ALL SELECT 'lineitem', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM lineitem) ON COLUMNS(*))
), steps(data_type, narrower) AS (
    VALUES ('BIGINT', 'int'), ('DOUBLE', 'bigint'), ('TIMESTAMP', 'date')
), counted AS (
    SELECT table_name, column_name, lower(data_type) AS actual_data_type, narrower, count(value) AS value_count,
        count(*) FILTER (CASE data_type
            WHEN 'BIGINT' THEN value::BIGINT NOT BETWEEN -2147483648 AND 2147483647
            WHEN 'DOUBLE' THEN NOT isfinite(value::DOUBLE) OR value::DOUBLE % 1 != 0 OR abs(value::DOUBLE) >= 2 ** 63
            ELSE value NOT LIKE '% 00:00:00'
        END) AS blocking_count
    FROM information_schema.columns JOIN steps USING (data_type) LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN ('freight_customers', 'freight_orders', 'parcel_scans', 'orders', 'lineitem')
    GROUP BY ALL
)
SELECT table_name, column_name, actual_data_type,
    if(blocking_count = 0 AND value_count > 0, narrower, actual_data_type) AS inferred_data_type, blocking_count
FROM counted
