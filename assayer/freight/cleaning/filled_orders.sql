WITH finite AS (
    SELECT order_id, amount::DOUBLE AS stored_amount, if(isfinite(weight_kg), weight_kg, NULL) AS weight, distance_km
    FROM freight_orders
)
SELECT order_id, coalesce(stored_amount, median(stored_amount) OVER ()) AS amount,
    coalesce(weight, avg(weight) OVER ()) AS weight_kg, coalesce(distance_km, 0) AS distance_km,
    (stored_amount IS NULL AND amount IS NOT NULL)::INT + (weight IS NULL AND weight_kg IS NOT NULL)::INT
        + (distance_km IS NULL)::INT AS filled_count
FROM finite
