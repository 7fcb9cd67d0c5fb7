WITH fenced AS (
    SELECT scan_id, depot_code, if(isfinite(weight_kg), weight_kg, NULL) AS weight,
        quantile_cont(weight, 0.25) OVER depot AS q1, quantile_cont(weight, 0.75) OVER depot AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM parcel_scans
    WINDOW depot AS (PARTITION BY depot_code)
)
SELECT DISTINCT scan_id, depot_code, (q3 > q1 AND (weight < low - 1e-9 OR weight > high + 1e-9)) IS TRUE AS is_outlier,
    if(is_outlier, if(weight < low, low, high), weight) AS capped_weight_kg
FROM fenced
