WITH lengths(table_name, column_name, low, high) AS (VALUES
    ('freight_customers', 'company_name', 3, 80),
    ('freight_orders', 'country_code', 2, 2),
    ('freight_orders', 'remarks', 1, 500),
    ('parcel_scans', 'note', 1, 500)
)
SELECT table_name, column_name, row_key, length(value)::INT AS value_length,
    if(length(value) < low, 'too_short', 'too_long') AS problem
FROM bronze_cells NATURAL JOIN lengths
WHERE length(value) NOT BETWEEN low AND high
