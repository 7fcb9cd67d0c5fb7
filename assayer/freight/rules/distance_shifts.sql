WITH gaps AS (
    SELECT service_level, created_at < '2024-07-01' AS early, abs(
        sum(early::INT) OVER upto / nullif(sum(early::INT) OVER whole, 0)
        - sum((NOT early)::INT) OVER upto / nullif(sum((NOT early)::INT) OVER whole, 0)
    ) AS gap
    FROM freight_orders
    WHERE service_level IS NOT NULL AND created_at IS NOT NULL AND distance_km IS NOT NULL
    WINDOW whole AS (PARTITION BY service_level), upto AS (PARTITION BY service_level ORDER BY distance_km)
)
SELECT service_level, count(*) FILTER (early) AS baseline_count, count(*) FILTER (NOT early) AS current_count,
    max(gap) AS ks_statistic
FROM gaps GROUP BY service_level
