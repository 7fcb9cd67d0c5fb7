WITH readings AS (
    FROM (SELECT scan_id, weight_kg, temperature_c, remaining_km::DOUBLE AS remaining_km FROM parcel_scans)
    UNPIVOT (value FOR column_name IN (weight_kg, temperature_c, remaining_km))
    WHERE isfinite(value)
), quartiles AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM readings GROUP BY ALL
)
SELECT DISTINCT column_name, scan_id, value AS outlier_value, if(value < q1, 'low', 'high') AS side,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM readings NATURAL JOIN quartiles
WHERE q1 < q3 AND (value < lower_fence - 1e-9 OR value > upper_fence + 1e-9)
