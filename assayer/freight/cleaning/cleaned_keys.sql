SELECT table_name, row_key, nullif(upper(trim(value, ' ')), '') AS cleaned_key,
    regexp_full_match(cleaned_key, if(column_name = 'account_ref', 'AC', 'FO') || '-[0-9]{12}') IS TRUE AS is_valid,
    if(cleaned_key IS NULL, NULL, count(DISTINCT row_key) OVER (PARTITION BY table_name, cleaned_key)) AS id_count
FROM bronze_cells
WHERE column_name IN ('account_ref', 'order_ref')
