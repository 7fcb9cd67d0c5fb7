WITH texts AS (
    SELECT table_name, column_name, lower(trim(value, ' ')) AS text,
        (try_cast(text[:10] AS DATE) >= DATE '0001-01-01') IS TRUE AS opens_with_day
    FROM bronze_cells NATURAL JOIN bronze_columns WHERE is_text AND value IS NOT NULL
), fitted AS (
    SELECT table_name, column_name, list_filter([
        ('boolean', avg((text IN ('true', 'false', 'yes', 'no', 'y', 'n', 't', 'f'))::INT)),
        ('int', avg(regexp_full_match(text, '[+-]?\d{1,9}')::INT)),
        ('bigint', avg(regexp_full_match(text, '[+-]?\d{1,18}')::INT)),
        ('double', avg(regexp_full_match(text, '[+-]?(\d+[.]?\d*|[.]\d+)(e[+-]?\d+)?')::INT)),
        ('date', avg((opens_with_day AND regexp_full_match(text, '\d{4}-\d\d-\d\d'))::INT)),
        ('timestamp', avg((
            opens_with_day AND regexp_full_match(text, '\d{4}-\d\d-\d\d[ t]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d([.]\d+)?)?')
        )::INT))
    ], lambda fit: fit[2] >= 0.95)[1] AS best
    FROM texts GROUP BY table_name, column_name
)
SELECT table_name, column_name, type_name AS actual_data_type, coalesce(best[1], type_name) AS inferred_data_type,
    inferred_data_type = type_name AS is_matched, best[2] AS fit_share
FROM bronze_columns NATURAL LEFT JOIN fitted
