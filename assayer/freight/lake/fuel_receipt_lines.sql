WITH judged AS (
    SELECT line_id, split(raw_line, ',') AS parts, CASE
        WHEN len(parts) != 5 THEN 'field_count'
        WHEN NOT regexp_full_match(raw_line, '\d{0,18},[^,]*,(\d{4}-\d\d-\d\d)?(,(-?\d+([.]\d+)?)?){2}')
            THEN 'bad_value'
        WHEN parts[3] != '' AND (try_cast(parts[3] AS DATE) >= DATE '0001-01-01') IS NOT TRUE THEN 'bad_value'
    END AS reason, if(reason IS NULL, parts, NULL) AS fields
    FROM landing_lines WHERE file_name = 'fuel_receipts.2024.csv' AND raw_line != ''
)
SELECT line_id, if(reason IS NULL, 'loaded', 'quarantined') AS status, reason,
    nullif(fields[1], '')::BIGINT AS receipt_id, nullif(fields[2], '') AS depot_code,
    nullif(fields[3], '')::DATE AS bought_on, nullif(fields[4], '')::DOUBLE AS litres,
    nullif(fields[5], '')::DOUBLE AS amount_eur
FROM judged
