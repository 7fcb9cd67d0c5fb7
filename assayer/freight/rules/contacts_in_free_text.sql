WITH texts(table_name, column_name, row_key, text) AS (
    SELECT 'freight_orders', 'remarks', order_id, remarks FROM freight_orders
    UNION ALL SELECT 'parcel_scans', 'note', scan_id, note FROM parcel_scans
    UNION ALL SELECT 'documents', 'text', doc_id, text FROM documents
), found AS (
    SELECT *, 'email' AS pattern_name,
        regexp_extract_all(text, '[A-Za-z0-9._-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') AS matches
    FROM texts
    UNION ALL SELECT *, 'phone', regexp_extract_all(text, '\+[0-9][0-9 ()-]{6,}[0-9]') FROM texts
)
SELECT table_name, column_name, row_key, pattern_name, matches[1] AS first_match, len(matches)::INT AS match_count
FROM found
WHERE len(matches) > 0
