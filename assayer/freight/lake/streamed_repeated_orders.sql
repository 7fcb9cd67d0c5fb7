SELECT order_id, count(*) AS occurrences, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
    count(DISTINCT amount) > 1 AS amounts_conflict
FROM freight_orders
GROUP BY order_id
HAVING count(*) > 1
