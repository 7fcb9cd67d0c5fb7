SELECT scanned_at::DATE::TIMESTAMP AS window_start, depot_code, count(*) AS row_count,
    count(*) FILTER (weight_kg IS NULL) AS null_weights,
    count(*) FILTER (isnan(temperature_c) OR temperature_c NOT BETWEEN -30 AND 60) AS bad_temperatures,
    count(*) FILTER (received_at - scanned_at > INTERVAL 1 HOUR) AS late_rows,
    if(null_weights * 10 > row_count, 'Failed', 'Passed') AS status
FROM parcel_scans
WHERE scanned_at IS NOT NULL
GROUP BY window_start, depot_code
