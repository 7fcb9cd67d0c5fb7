FROM (
    SELECT order_id, customer_id, nullif(upper(trim(status, ' ')), '') AS status,
        if(amount < 0, NULL, amount) AS amount, updated_at
    FROM freight_orders
)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, amount DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST
) = 1
