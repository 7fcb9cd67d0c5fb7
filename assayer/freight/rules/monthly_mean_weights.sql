SELECT *, if(observed BETWEEN 12 AND 20, 'Passed', 'Failed') AS status,
    CASE WHEN observed IS NULL THEN 'Unknown' WHEN status = 'Failed' THEN 'Aggregate' END AS failure_type
FROM (
    SELECT depot_code, date_trunc('month', received_at)::DATE AS batch_month,
        count(*) FILTER (isfinite(weight_kg)) AS value_count, avg(weight_kg) FILTER (isfinite(weight_kg)) AS observed
    FROM parcel_scans GROUP BY ALL
)
