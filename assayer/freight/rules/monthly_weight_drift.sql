WITH binned AS (
    SELECT depot_code, date_trunc('month', received_at)::DATE AS batch_month,
        len(list_filter([2, 5, 10, 20, 50, 100], lambda cut: weight_kg >= cut)) AS bin
    FROM parcel_scans WHERE depot_code IS NOT NULL AND isfinite(weight_kg)
), baseline AS (
    SELECT bin, count(*) FILTER (batch_month < '2024-04-01') AS earlier, (earlier + 1) / (sum(earlier) OVER () + 7) AS q
    FROM binned GROUP BY bin
), later AS (
    SELECT depot_code, batch_month, bin, count(*) AS n, n / sum(n) OVER (PARTITION BY depot_code, batch_month) AS p
    FROM binned WHERE batch_month >= '2024-04-01' GROUP BY depot_code, batch_month, bin
)
SELECT depot_code, batch_month, sum(n)::BIGINT AS value_count, sum(p * ln(p / q)) AS divergence,
    if(divergence < 0.02, 'Passed', 'Failed') AS status
FROM later NATURAL JOIN baseline
GROUP BY depot_code, batch_month
