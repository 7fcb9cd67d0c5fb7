WITH cells AS (
    FROM (
        SELECT 'freight_orders' AS table_name, order_id AS row_key, (created_at < '2024-04-01') IS TRUE AS is_trusted,
            currency, status, service_level, country_code
        FROM freight_orders
    ) UNPIVOT (value FOR column_name IN (currency, status, service_level, country_code))
    UNION ALL
    FROM (SELECT 'parcel_scans', scan_id, received_at < '2024-04-01', depot_code, status FROM parcel_scans)
    UNPIVOT (value FOR column_name IN (depot_code, status))
)
SELECT table_name, column_name, value AS failed_value, count(*) AS row_count, min(row_key) AS first_row_key
FROM cells SEMI JOIN (FROM cells WHERE is_trusted) USING (table_name, column_name)
GROUP BY ALL
HAVING NOT bool_or(is_trusted)
