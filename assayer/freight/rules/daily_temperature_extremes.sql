WITH batches AS (
    SELECT depot_code, received_at::DATE AS batch_date, if(isfinite(temperature_c), temperature_c, NULL) AS value
    FROM parcel_scans
), extremes(depot_code, batch_date, statistic, observed, low, high) AS (
    SELECT depot_code, batch_date, 'min', min(value), -30, 5 FROM batches GROUP BY depot_code, batch_date
    UNION ALL SELECT depot_code, batch_date, 'max', max(value), 10, 60 FROM batches GROUP BY depot_code, batch_date
)
SELECT * EXCLUDE (low, high), if(observed BETWEEN low AND high, 'Passed', 'Failed') AS status,
    CASE WHEN observed IS NULL THEN 'Unknown' WHEN status = 'Failed' THEN 'Aggregate' END AS failure_type
FROM extremes
