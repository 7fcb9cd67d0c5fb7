SELECT scan_id, order_id, remaining_km,
    lag(scan_id) OVER along AS previous_scan_id, lag(remaining_km) OVER along AS previous_km
FROM (SELECT DISTINCT scan_id, order_id, scanned_at, remaining_km FROM parcel_scans)
WHERE order_id IS NOT NULL AND scanned_at IS NOT NULL AND remaining_km IS NOT NULL
WINDOW along AS (PARTITION BY order_id ORDER BY scanned_at, scan_id)
QUALIFY remaining_km > previous_km
