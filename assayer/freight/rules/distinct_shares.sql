WITH checks(table_name, column_name, low, high) AS (VALUES
    ('freight_customers', 'email', 0.9, 1),
    ('freight_customers', 'fax', 0.5, 1),
    ('freight_orders', 'order_ref', 0.99, 1),
    ('parcel_scans', 'scan_id', 0.98, 1),
    ('parcel_scans', 'order_id', 0.1, 0.5),
    ('parcel_scans', 'depot_code', 0, 0.05)
)
SELECT table_name, column_name, count(row_key) AS row_count, count(DISTINCT value) AS distinct_count,
    distinct_count / nullif(row_count, 0) AS observed, if(observed BETWEEN low AND high, 'Passed', 'Failed') AS status
FROM checks NATURAL LEFT JOIN bronze_cells
GROUP BY table_name, column_name, low, high
