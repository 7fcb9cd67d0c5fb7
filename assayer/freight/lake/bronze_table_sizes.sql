WITH sizes(table_name, row_count) AS (
    SELECT 'freight_customers', count(*) FROM freight_customers
    UNION ALL SELECT 'freight_orders', count(*) FROM freight_orders
    UNION ALL SELECT 'parcel_scans', count(*) FROM parcel_scans
)
SELECT table_name, row_count, row_count AS distinct_row_ids, count(*)::INT AS column_count
FROM sizes NATURAL JOIN bronze_columns
GROUP BY ALL
