SELECT 'freight_orders' AS table_name, 'customer_id' AS column_name, order_id AS row_key, customer_id AS failed_value
FROM freight_orders ANTI JOIN freight_customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'parcel_scans', 'customer_id', scan_id, customer_id
FROM parcel_scans ANTI JOIN freight_customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'parcel_scans', 'order_id', scan_id, order_id
FROM parcel_scans ANTI JOIN freight_orders USING (order_id) WHERE order_id IS NOT NULL
