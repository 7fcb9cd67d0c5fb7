WITH compared AS (
    SELECT DISTINCT wanted.*, replace(type_name, 'timestamp_ntz', 'timestamp') AS actual_type,
        CASE WHEN type_name IS NULL THEN 'Schema' WHEN lower(expected_type) != actual_type THEN 'TypeMismatch' END
            AS failure_type
    FROM schema_contract AS wanted LEFT JOIN bronze_columns AS actual
        ON lower(wanted.table_name) = actual.table_name AND lower(wanted.column_name) = actual.column_name
)
SELECT * EXCLUDE (failure_type), if(failure_type IS NULL, 'Passed', 'Failed') AS status, failure_type FROM compared
