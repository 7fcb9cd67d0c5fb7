WITH cells AS (
    SELECT *, if(is_text, trim(value, ' '), NULL) AS text FROM bronze_columns NATURAL LEFT JOIN bronze_cells
), chosen AS (
    SELECT table_name, column_name, CASE
        WHEN avg((
            regexp_full_match(text, '\d{4}-\d\d-\d\d') AND (try_cast(text AS DATE) >= DATE '0001-01-01') IS TRUE
        )::INT) FILTER (text IS NOT NULL) >= 0.95 THEN ('to_date', count(text))
        WHEN regexp_matches(column_name, '_(ref|code)$') AND bool_or(upper(text) != value)
            THEN ('upper_trim', count(*) FILTER (upper(text) != value))
        WHEN count(DISTINCT lower(text)) < count(DISTINCT text)
            THEN ('lower_trim', count(*) FILTER (lower(text) != value))
        WHEN bool_or(text != value) THEN ('trim', count(*) FILTER (text != value))
        WHEN is_numeric AND NOT ends_with(column_name, '_id') AND count(value) BETWEEN 1 AND count(*) - 1
            THEN ('fill_median', count(*) - count(value))
        ELSE ('none', 0)
    END AS choice
    FROM cells GROUP BY table_name, column_name, is_numeric
)
SELECT table_name, column_name, choice[1] AS action, choice[2] AS affected_rows FROM chosen
