SELECT *, if(observed BETWEEN 0 AND 10000, 'Passed', 'Failed') AS status,
    CASE WHEN observed IS NULL THEN 'Unknown' WHEN status = 'Failed' THEN 'Aggregate' END AS failure_type
FROM (
    SELECT customer_id, currency, count(amount) AS value_count, sum(amount) AS observed
    FROM freight_orders GROUP BY ALL
)
