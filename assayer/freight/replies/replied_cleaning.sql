WITH unfenced AS (
    SELECT *, reply.regexp_replace('^\s*```[A-Za-z]*', '').regexp_replace('```\s*$', '') AS text
    FROM model_replies WHERE task = 'cleaning'
), parsed AS (
    SELECT *, if(json_valid(text), text, NULL) AS document, (
        json_type(document, '$.cleaning_expression') = 'VARCHAR'
        AND NOT regexp_full_match(document ->> 'cleaning_expression', '(?i)\s*none\s*')
    ) IS TRUE AS proposed
    FROM unfenced
)
SELECT reply_id, table_name, column_name, if(proposed, 'Proposed', 'Skipped') AS status,
    if(proposed, document ->> 'cleaning_expression', NULL) AS cleaning_expression,
    if(proposed, document ->> 'description', NULL) AS description,
    if(proposed, NULL, coalesce(document ->> 'reason_if_skipped', 'No AI response')) AS reason_if_skipped
FROM parsed
