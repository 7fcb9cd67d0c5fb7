SELECT table_name, column_name, row_key
FROM bronze_cells
WHERE value IS NULL AND (
    table_name = 'freight_customers' AND column_name IN ('email', 'created_at')
    OR table_name = 'freight_orders' AND column_name IN ('customer_id', 'order_date', 'amount')
    OR table_name = 'parcel_scans' AND column_name IN ('order_id', 'depot_code', 'scanned_at', 'device.model')
)
