SELECT order_id, count(*) FILTER (is_order) AS order_rows, count(*) FILTER (NOT is_order) AS scan_rows
FROM (SELECT order_id, true AS is_order FROM freight_orders UNION ALL SELECT order_id, false FROM parcel_scans)
WHERE left(md5(order_id::VARCHAR), 4) < '028f'
GROUP BY order_id
