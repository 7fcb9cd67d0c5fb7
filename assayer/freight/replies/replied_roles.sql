WITH proposals AS (
    SELECT table_name, regexp_extract(CASE
        WHEN contains(reply, '```json') THEN split(split(reply, '```json')[-1], '```')[1]
        WHEN contains(reply, '```') THEN split(reply, '```')[2]
        ELSE reply
    END, '(?s)\[.*?\]') AS proposal
    FROM model_replies WHERE task = 'labels'
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY received_at DESC, reply_id DESC) = 1
), entries AS (
    SELECT table_name, unnest(listed) AS entry, generate_subscripts(listed, 1) AS place
    FROM (SELECT table_name, json_extract(proposal, '$[*]') AS listed FROM proposals WHERE json_valid(proposal))
)
SELECT table_name, column_name, arg_min(entry ->> 'label', place) AS label
FROM catalog_columns JOIN entries USING (table_name)
WHERE lower(entry ->> 'column_name') = lower(column_name)
    AND (entry ->> 'label') IN ('primary_key', 'pii', 'timestamp', 'measure', 'category')
GROUP BY ALL
