WITH proposals AS (
    SELECT table_name, coalesce(
        nullif(regexp_extract(reply, '(?s)```(?:json)?\s*(\[\s*\{.*?\}\s*\])\s*```', 1), ''),
        regexp_extract(reply, '(?s)\[\s*\{.*?\}\s*\]')
    ) AS proposal
    FROM model_replies WHERE task = 'schema'
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY received_at DESC, reply_id DESC) = 1
)
SELECT table_name, column_name, data_type AS actual_data_type,
    lower(list_filter(
        json_extract(proposal, '$[*]'), lambda entry: lower(entry ->> 'column_name') = lower(column_name)
    )[1] ->> 'inferred_data_type') AS inferred_data_type,
    (inferred_data_type = lower(data_type)) IS TRUE AS is_matched
FROM catalog_columns JOIN proposals USING (table_name)
WHERE json_valid(proposal)
