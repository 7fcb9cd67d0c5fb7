-- One row per cell of the bronze tables and per field of a scan's device, with the value as text.
FROM (SELECT 'freight_customers' AS table_name, customer_id AS row_key, COLUMNS(*)::VARCHAR FROM freight_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_key))))
UNION ALL
FROM (SELECT 'freight_orders' AS table_name, order_id AS row_key, COLUMNS(*)::VARCHAR FROM freight_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_key))))
UNION ALL
FROM (
    SELECT 'parcel_scans' AS table_name, scan_id AS row_key, COLUMNS(*)::VARCHAR, device.model AS "device.model",
        device.firmware AS "device.firmware", device.battery_pct::VARCHAR AS "device.battery_pct"
    FROM parcel_scans
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_key))))
