WITH rules(Rule, Rule_Display_Name, Metric) AS (VALUES
    ('expect_column_to_exist', 'Column Must Be Present', 'Completeness'),
    ('expect_column_values_to_be_in_type_list', 'Consistent Data Type', 'Validity'),
    ('expect_column_values_to_be_in_set', 'Value Must Be from Approved List', 'Validity'),
    ('expect_column_distinct_values_to_be_in_set', 'Distinct Values from Approved List', 'Uniqueness')
), lists AS (
    SELECT table_name, column_name, list(approved_value) AS approved
    FROM approved_values WHERE approved_value IS NOT NULL GROUP BY ALL
), failures(table_name, column_name, Rule, Failure_Type, Failed_Value, Failed_Row_ID) AS (
    SELECT table_name, column_name, 'expect_column_values_to_be_in_type_list', 'TypeMismatch', type_name, 'Aggregate'
    FROM bronze_columns WHERE type_name NOT IN ('string', 'int', 'double')
    UNION ALL
    SELECT table_name, column_name,
        unnest(['expect_column_values_to_be_in_set', 'expect_column_distinct_values_to_be_in_set']),
        'RowLevel', value, row_key::VARCHAR
    FROM bronze_cells NATURAL JOIN bronze_columns NATURAL JOIN lists WHERE NOT list_contains(approved, value)
    UNION ALL
    SELECT DISTINCT lower(table_name), column_name, 'expect_column_to_exist',
        'Schema', 'Column ' || column_name || ' does not exist', 'N/A'
    FROM schema_contract
    WHERE lower(table_name) IN (SELECT table_name FROM bronze_columns)
        AND lower(table_name || '.' || column_name) NOT IN (SELECT table_name || '.' || column_name FROM bronze_columns)
), checks AS (SELECT table_name, column_name, unnest((SELECT list(Rule) FROM rules)) AS Rule FROM bronze_columns)
SELECT table_name AS "Table", column_name AS "Column", Rule, Rule_Display_Name, Metric,
    if(Failure_Type IS NULL, 'Passed', 'Failed') AS Status, Failure_Type, Failed_Value, Failed_Row_ID
FROM checks NATURAL FULL JOIN failures NATURAL JOIN rules
