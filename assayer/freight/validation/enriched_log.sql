WITH known(rule, known_name, known_metric) AS (VALUES
    ('expect_column_to_exist', 'Column Must Be Present', 'Completeness'),
    ('expect_column_values_to_be_in_type_list', 'Consistent Data Type', 'Validity'),
    ('expect_column_values_to_be_in_set', 'Value Must Be from Approved List', 'Validity'),
    ('expect_column_distinct_values_to_be_in_set', 'Distinct Values from Approved List', 'Uniqueness')
)
SELECT execution_id, table_name, column_name, rule, status, failed_row_id,
    coalesce(rule_display_name, known_name, rule) AS rule_display_name,
    coalesce(metric, known_metric, 'Other') AS metric
FROM rule_log LEFT JOIN known USING (rule)
