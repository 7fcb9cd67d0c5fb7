WITH lists AS (
    SELECT table_name, column_name, list(approved_value) AS approved
    FROM approved_values WHERE approved_value IS NOT NULL GROUP BY ALL
), specs AS (
    SELECT *, replace(rule, 'expect_column_', '') AS kind, CASE
        WHEN type_name IS NULL THEN 'Schema'
        WHEN kind = 'values_to_not_be_null' THEN NULL
        WHEN NOT if(kind = 'values_to_be_between', is_numeric, is_text) THEN 'Error'
        WHEN kind = 'values_to_be_in_set' AND approved IS NULL THEN 'Error'
        WHEN kind LIKE '%regex' AND try(regexp_matches('', argument)) IS NULL THEN 'Error'
    END AS broken
    FROM rule_specs NATURAL LEFT JOIN bronze_columns NATURAL LEFT JOIN lists
    WHERE kind IN (
        'values_to_not_be_null', 'values_to_be_between', 'value_lengths_to_be_between', 'values_to_be_in_set',
        'values_to_match_regex', 'values_to_not_match_regex'
    )
), counted AS (
    SELECT spec_id, count(row_key) FILTER (value IS NOT NULL OR kind = 'values_to_not_be_null') AS checked_count,
        count(row_key) FILTER (CASE kind
            WHEN 'values_to_not_be_null' THEN value IS NULL
            WHEN 'values_to_be_between'
                THEN isnan(value::DOUBLE) OR value::DOUBLE < min_value OR value::DOUBLE > max_value
            WHEN 'value_lengths_to_be_between' THEN length(value) < min_value OR length(value) > max_value
            WHEN 'values_to_be_in_set' THEN NOT list_contains(approved, value)
            WHEN 'values_to_match_regex' THEN NOT regexp_matches(value, argument)
            ELSE regexp_matches(value, argument)
        END) AS failure_count
    FROM specs NATURAL LEFT JOIN bronze_cells WHERE broken IS NULL GROUP BY spec_id
), judged AS (
    SELECT *, CASE
        WHEN failure_count > 0 AND (checked_count - failure_count) / checked_count < coalesce(mostly, 1) THEN 'RowLevel'
        ELSE broken
    END AS failure_type
    FROM specs NATURAL LEFT JOIN counted
)
SELECT spec_id, if(failure_type IS NULL, 'Passed', 'Failed') AS status, failure_type, checked_count, failure_count
FROM judged
