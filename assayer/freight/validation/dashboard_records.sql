SELECT DISTINCT column_name AS "Column", execution_id AS Execution_ID, failed_row_id AS Failed_Row_ID,
    failed_value AS Failed_Value, failure_type AS Failure_Type, metric AS Metric, rule AS Rule,
    rule_display_name AS Rule_Display_Name, run_timestamp AS Run_Timestamp, status AS Status, table_name AS "Table",
    rule_description AS Rule_Description
FROM rule_log
WHERE metric = 'User Generated Rule'
