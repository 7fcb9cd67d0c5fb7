WITH daily AS (
    SELECT column_name, batch_date, count(*) AS row_count, count(*) FILTER (is_null) AS null_count
    FROM (
        SELECT created_at::DATE AS batch_date, COLUMNS(['customer_id', 'amount', 'status', 'weight_kg']) IS NULL
        FROM freight_orders WHERE created_at IS NOT NULL
    ) UNPIVOT (is_null FOR column_name IN (customer_id, amount, status, weight_kg))
    GROUP BY ALL
)
SELECT *, sum(null_count) OVER earlier / sum(row_count) OVER earlier AS baseline_share,
    (null_count >= 3 AND null_count * sum(row_count) OVER earlier > 3 * row_count * sum(null_count) OVER earlier)
        IS TRUE AS is_spike
FROM daily
WINDOW earlier AS (
    PARTITION BY column_name ORDER BY batch_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
