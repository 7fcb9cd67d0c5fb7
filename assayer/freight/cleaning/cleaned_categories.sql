WITH entries AS (
    FROM approved_values WHERE table_name = 'freight_orders' AND approved_value IS NOT NULL
), spellings AS (
    SELECT column_name, approved_value, lower(trim(text, ' ')) AS spelling
    FROM (
        SELECT *, approved_value AS text, false AS is_alias FROM entries
        UNION ALL SELECT *, unnest(aliases), true FROM entries
    )
    QUALIFY rank() OVER (PARTITION BY column_name, spelling ORDER BY is_alias) = 1
), meanings AS (
    SELECT column_name, spelling, if(count(DISTINCT approved_value) = 1, 'ok', 'ambiguous') AS state,
        if(state = 'ok', min(approved_value), NULL) AS meant
    FROM spellings GROUP BY column_name, spelling
)
SELECT order_id,
    s.meant AS status, if(o.status IS NULL, 'missing', coalesce(s.state, 'unknown')) AS status_state,
    c.meant AS country_code, if(o.country_code IS NULL, 'missing', coalesce(c.state, 'unknown')) AS country_state
FROM freight_orders AS o
LEFT JOIN meanings AS s ON s.column_name = 'status' AND s.spelling = lower(trim(o.status, ' '))
LEFT JOIN meanings AS c ON c.column_name = 'country_code' AND c.spelling = lower(trim(o.country_code, ' '))
