WITH judged AS (
    SELECT order_id, updated_at, list_filter([
        CASE WHEN amount IS NULL THEN 'amount_missing' END,
        CASE WHEN amount NOT BETWEEN 0 AND 5000 THEN 'amount_range' END,
        CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM freight_customers)
            THEN 'customer_unknown' END,
        CASE WHEN order_date IS NOT NULL AND (
            regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND try_cast(order_date AS DATE) >= DATE '0001-01-01'
        ) IS NOT TRUE THEN 'date_invalid' END,
        CASE WHEN status IS NOT NULL AND status NOT IN (
            SELECT approved_value FROM approved_values
            WHERE table_name = 'freight_orders' AND column_name = 'status' AND approved_value IS NOT NULL
        ) THEN 'status_unapproved' END
    ], lambda name: name IS NOT NULL) AS broken
    FROM freight_orders
)
SELECT order_id, updated_at, array_to_string(broken, ',') AS failed_rules, len(broken)::INT AS failure_count
FROM judged WHERE len(broken) > 0
