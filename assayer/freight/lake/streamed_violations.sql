WITH entries AS (FROM approved_values WHERE table_name = 'parcel_scans')
SELECT scan_id, 'order_missing' AS rule_name, received_at FROM parcel_scans WHERE order_id IS NULL
UNION
SELECT scan_id, 'weight_range', received_at
FROM parcel_scans WHERE isnan(weight_kg) OR weight_kg NOT BETWEEN 0.01 AND 2500
UNION
SELECT scan_id, 'status_unapproved', received_at
FROM parcel_scans ANTI JOIN entries ON column_name = 'status' AND approved_value = status WHERE status IS NOT NULL
UNION
SELECT scan_id, 'depot_unapproved', received_at
FROM parcel_scans ANTI JOIN entries ON column_name = 'depot_code' AND approved_value = depot_code
WHERE depot_code IS NOT NULL
