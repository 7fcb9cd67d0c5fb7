WITH reordered AS (
    SELECT order_id, created_at, trim(order_date, ' ') AS text, CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN text[:10]
        WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}|\d\d[.]\d\d[.]\d{4}')
            THEN concat_ws('-', text[7:], text[4:5], text[:2])
        WHEN regexp_full_match(text, '\d{8}') THEN concat_ws('-', text[:4], text[5:6], text[7:])
    END AS iso, if(iso LIKE '0000%', NULL, try_cast(iso AS DATE)) AS parsed
    FROM freight_orders
)
SELECT order_id, coalesce(parsed, created_at::DATE, DATE '1970-01-01') AS order_date,
    CASE WHEN parsed IS NOT NULL THEN 'parsed' WHEN created_at IS NOT NULL THEN 'created_at' ELSE 'default' END
        AS date_source
FROM reordered
