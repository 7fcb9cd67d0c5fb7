WITH readings AS (
    FROM (
        SELECT received_at < '2024-07-01' AS early, weight_kg, temperature_c, remaining_km::DOUBLE AS remaining_km
        FROM parcel_scans
    ) UNPIVOT (value FOR column_name IN (weight_kg, temperature_c, remaining_km))
    WHERE isfinite(value)
), gaps AS (
    SELECT column_name, early, abs(
        sum(early::INT) OVER upto / nullif(sum(early::INT) OVER whole, 0)
        - sum((NOT early)::INT) OVER upto / nullif(sum((NOT early)::INT) OVER whole, 0)
    ) AS gap
    FROM readings
    WINDOW whole AS (PARTITION BY column_name), upto AS (PARTITION BY column_name ORDER BY value)
), tested AS (
    SELECT column_name, count(*) FILTER (early) AS baseline_count, count(*) FILTER (NOT early) AS current_count,
        max(gap) AS ks_statistic, sqrt(baseline_count * current_count / (baseline_count + current_count)) AS root,
        (root + 0.12 + 0.11 / root) * ks_statistic AS scaled
    FROM (SELECT unnest(['weight_kg', 'temperature_c', 'remaining_km']) AS column_name) NATURAL LEFT JOIN gaps
    GROUP BY column_name
), summed AS (
    SELECT *, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled) FOR k IN range(1, 5000)]) AS series
    FROM tested
)
SELECT column_name, baseline_count, current_count, ks_statistic,
    CASE WHEN ks_statistic = 0 THEN 1 WHEN series < 1e-12 THEN 0 ELSE series END AS p_value,
    if(p_value > 0.05, 'Passed', 'Failed') AS status
FROM summed
