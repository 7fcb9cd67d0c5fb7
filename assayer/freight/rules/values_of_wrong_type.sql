WITH meant(table_name, column_name, expected_type) AS (VALUES
    ('freight_customers', 'credit_limit', 'double'),
    ('freight_customers', 'last_seen', 'timestamp'),
    ('freight_orders', 'parcel_count', 'int'),
    ('freight_orders', 'is_insured', 'boolean')
)
SELECT table_name, column_name, expected_type, row_key, value AS failed_value
FROM (SELECT *, lower(trim(value, ' ')) AS text FROM bronze_cells NATURAL JOIN meant)
WHERE value IS NOT NULL AND CASE expected_type
    WHEN 'int' THEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INT) IS NOT NULL
    WHEN 'double' THEN regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?')
    WHEN 'boolean' THEN text IN ('true', 'false', 'yes', 'no', 'y', 'n', 't', 'f')
    ELSE regexp_full_match(text, '\d{4}-\d\d-\d\d[ t]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d([.]\d+)?)?')
        AND try_cast(text[:10] AS DATE) >= DATE '0001-01-01'
END IS NOT TRUE
