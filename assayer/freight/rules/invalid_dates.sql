SELECT row_key AS order_id, column_name, value AS failed_value,
    if(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), 'no_such_day', 'layout') AS problem
FROM bronze_cells
WHERE column_name IN ('order_date', 'promised_date') AND value IS NOT NULL
    AND (problem = 'layout' OR try_cast(value AS DATE) IS NULL OR value LIKE '0000%')
