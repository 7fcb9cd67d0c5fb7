SELECT *, if(observed BETWEEN 1 AND 20, 'Passed', 'Failed') AS status,
    CASE WHEN observed IS NULL THEN 'Unknown' WHEN status = 'Failed' THEN 'Aggregate' END AS failure_type
FROM (
    SELECT depot_code, device.model AS device_model, count(*) FILTER (isfinite(temperature_c)) AS value_count,
        stddev_samp(temperature_c) FILTER (isfinite(temperature_c)) AS observed
    FROM parcel_scans GROUP BY ALL
)
