WITH readings AS (
    FROM (SELECT scan_id, weight_kg, temperature_c, remaining_km::DOUBLE AS remaining_km FROM parcel_scans)
    UNPIVOT (value FOR column_name IN (weight_kg, temperature_c, remaining_km))
    WHERE isfinite(value)
), moments AS (
    SELECT column_name, avg(value) AS mean, stddev_samp(value) AS deviation
    FROM readings GROUP BY ALL HAVING min(value) < max(value)
)
SELECT DISTINCT column_name, scan_id, value AS failed_value, (value - mean) / deviation AS z_score
FROM readings NATURAL JOIN moments
WHERE abs(z_score) >= 3
