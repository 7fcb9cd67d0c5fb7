WITH described(table_name, column_name, type_name, is_numeric) AS (
    SELECT table_name, column_name, type_name, is_numeric FROM bronze_columns
    UNION ALL VALUES
        ('parcel_scans', 'device.model', 'string', false),
        ('parcel_scans', 'device.firmware', 'string', false),
        ('parcel_scans', 'device.battery_pct', 'int', true)
), cells AS (
    SELECT *, CASE WHEN is_numeric AND isfinite(try_cast(value AS DOUBLE)) THEN value::DOUBLE END AS number,
        CASE type_name WHEN 'string' THEN value WHEN 'timestamp_ntz' THEN left(value, 19) END AS text
    FROM described NATURAL LEFT JOIN bronze_cells
)
SELECT table_name, column_name, count(value) AS value_count, count(row_key) - count(value) AS null_count,
    if(type_name LIKE '%<%', NULL, count(DISTINCT if(number = 0, '0', value))) AS distinct_count,
    min(number) AS min_number, max(number) AS max_number, min(text) AS min_text, max(text) AS max_text
FROM cells GROUP BY table_name, column_name, type_name
