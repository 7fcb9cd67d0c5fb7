SELECT table_name, column_name, CASE
    WHEN type_name IN ('date', 'timestamp_ntz') OR avg(regexp_matches(text, '^\d{4}-\d\d-\d\d')::INT) >= 0.5
        THEN 'timestamp'
    WHEN key_like AND count(value) = count(*) AND count(DISTINCT value) >= 0.9 * count(*) THEN 'primary_key'
    WHEN regexp_matches(column_name, 'name|mail|phone|address|ssn|iban|passport|birth')
        OR avg(regexp_full_match(text, '[^@ ]+@[^@ ]+|\+[0-9 ()/-]{8,}')::INT) >= 0.5 THEN 'pii'
    WHEN is_numeric AND NOT key_like THEN 'measure'
    ELSE 'category'
END AS label
FROM (
    SELECT *, if(is_text, trim(value, ' '), NULL) AS text, regexp_matches(column_name, '(^id|_id|key)$') AS key_like
    FROM bronze_columns NATURAL LEFT JOIN bronze_cells
)
GROUP BY table_name, column_name, type_name, is_numeric, key_like
