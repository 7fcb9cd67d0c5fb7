SELECT order_id, CASE WHEN amount >= 0 THEN round(amount, 0)::DECIMAL(12, 0) END AS amount,
    CASE WHEN isfinite(weight_kg) AND weight_kg >= 0 THEN round(weight_kg::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE END
        AS weight_kg,
    ((amount < 0) IS TRUE)::INT + ((weight_kg < 0 OR NOT isfinite(weight_kg)) IS TRUE)::INT AS replaced_count
FROM freight_orders
