SELECT table_name, column_name, row_key,
    CASE WHEN word IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN word IN ('false', 'f', 'no', 'n', '0') THEN false END AS flag,
    CASE WHEN coalesce(word, '') = '' THEN 'missing' WHEN flag IS NULL THEN 'unrecognised' ELSE 'ok' END AS state
FROM (SELECT *, lower(trim(value, ' ')) AS word FROM bronze_cells WHERE column_name IN ('newsletter', 'is_insured'))
