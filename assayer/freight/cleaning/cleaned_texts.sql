SELECT table_name, column_name, row_key,
    nullif(
        value.regexp_replace('[\t\n\r\x{A0}]', ' ', 'g').regexp_replace('[^\pL\pM\p{Nd} .,;&''@+/-]', '', 'g')
            .regexp_replace(' +', ' ', 'g').trim(' ').lower(),
        ''
    ) AS cleaned_value,
    cleaned_value IS DISTINCT FROM value AS changed
FROM bronze_cells
WHERE column_name IN ('company_name', 'remarks') AND value IS NOT NULL
