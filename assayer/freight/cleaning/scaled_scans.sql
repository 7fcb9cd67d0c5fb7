WITH finite AS (
    SELECT scan_id, if(isfinite(weight_kg), weight_kg, NULL) AS weight, remaining_km::DOUBLE AS km FROM parcel_scans
)
SELECT DISTINCT scan_id,
    (weight - min(weight) OVER ()) / nullif(max(weight) OVER () - min(weight) OVER (), 0) AS weight_minmax,
    (weight - avg(weight) OVER ()) / nullif(stddev_samp(weight) OVER (), 0) AS weight_z,
    (km - min(km) OVER ()) / nullif(max(km) OVER () - min(km) OVER (), 0) AS remaining_minmax,
    (km - avg(km) OVER ()) / nullif(stddev_samp(km) OVER (), 0) AS remaining_z
FROM finite
