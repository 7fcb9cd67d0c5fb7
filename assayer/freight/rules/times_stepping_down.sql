WITH times(table_name, row_key, failed_value) AS (
    SELECT 'freight_orders', order_id, created_at FROM freight_orders
    UNION ALL SELECT 'parcel_scans', scan_id, scanned_at FROM parcel_scans
)
SELECT *, lag(row_key) OVER along AS previous_key, lag(failed_value) OVER along AS previous_value
FROM times
WHERE failed_value IS NOT NULL
WINDOW along AS (PARTITION BY table_name ORDER BY row_key, failed_value)
QUALIFY failed_value < previous_value
