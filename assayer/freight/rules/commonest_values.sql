WITH checks(table_name, column_name, expected) AS (VALUES
    ('freight_customers', 'country_code', ['DE', 'FR']),
    ('freight_orders', 'service_level', ['ECONOMY', 'EXPRESS']),
    ('freight_orders', 'email', ['']),
    ('parcel_scans', 'depot_code', ['D01', 'D02']),
    ('parcel_scans', 'status', ['IN_HUB', 'IN_TRANSIT'])
), winners AS (
    SELECT table_name, column_name, value AS common_value, count(value) AS row_count,
        list_contains(any_value(expected), value) IS TRUE AS is_approved
    FROM checks NATURAL LEFT JOIN (FROM bronze_cells WHERE value IS NOT NULL)
    GROUP BY table_name, column_name, value
    QUALIFY rank() OVER (PARTITION BY table_name, column_name ORDER BY count(value) DESC) = 1
)
SELECT *, if(bool_and(is_approved) OVER (PARTITION BY table_name, column_name), 'Passed', 'Failed') AS status
FROM winners
