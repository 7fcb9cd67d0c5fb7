-- The top-level columns of the bronze tables, with their types as Spark spells them.
SELECT table_name, column_name, ordinal_position::INT AS ordinal,
    lower(data_type).replace('varchar', 'string').replace('integer', 'int').replace('timestamp', 'timestamp_ntz')
        .regexp_replace('^(.*)\[\]$', 'array<\1>').regexp_replace('^struct\((.*)\)$', 'struct<\1>')
        .replace(', ', ',').replace(' ', ':') AS type_name,
    data_type = 'VARCHAR' AS is_text,
    regexp_matches(data_type, '^(BIGINT|INTEGER|DOUBLE|DECIMAL)') AS is_numeric
FROM information_schema.columns
WHERE table_name IN ('freight_customers', 'freight_orders', 'parcel_scans')
