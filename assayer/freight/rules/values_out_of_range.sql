WITH ranges(table_name, column_name, low, high) AS (VALUES
    ('freight_orders', 'amount', 0, 5000),
    ('parcel_scans', 'weight_kg', 0.01, 2500),
    ('parcel_scans', 'temperature_c', -30, 60),
    ('parcel_scans', 'remaining_km', 0, NULL),
    ('parcel_scans', 'device.battery_pct', 0, 100)
), numbers AS (SELECT *, try_cast(value AS DOUBLE) AS number FROM bronze_cells NATURAL JOIN ranges)
SELECT table_name, column_name, row_key,
    CASE WHEN isnan(number) THEN 'not_a_number' WHEN number < low THEN 'below' ELSE 'above' END AS problem,
    if(isnan(number), NULL, number) AS failed_value
FROM numbers
WHERE isnan(number) OR number < low OR number > high
