SELECT table_name, column_name, row_key, value AS failed_value
FROM bronze_cells
WHERE NOT CASE table_name || '.' || column_name
    WHEN 'freight_customers.account_ref' THEN regexp_full_match(value, 'AC-[0-9]{12}')
    WHEN 'freight_orders.order_ref' THEN regexp_full_match(value, 'FO-[0-9]{12}')
    WHEN 'freight_orders.email' THEN regexp_full_match(value, '[a-z0-9._-]+@[a-z0-9-]+(\.[a-z0-9-]+)+')
    WHEN 'parcel_scans.depot_code' THEN regexp_full_match(value, 'D[0-9]{2}')
END
