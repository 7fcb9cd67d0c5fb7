SELECT table_name, column_name, ordinal, type_name AS data_type,
    array_to_string(list_sort(list(table_name) OVER (PARTITION BY lower(column_name))), ',') AS shared_by
FROM bronze_columns
