SELECT table_name, column_name, row_key, value AS failed_value,
    count(*) OVER (PARTITION BY table_name, column_name, value) AS occurrences
FROM bronze_cells
WHERE value IS NOT NULL AND table_name || '.' || column_name IN (
    'freight_customers.customer_id', 'freight_customers.email', 'freight_orders.order_ref', 'parcel_scans.scan_id'
)
QUALIFY occurrences > 1
