WITH parsed AS (
    SELECT reply_id, CASE WHEN json_type(
        if(json_valid(reply), reply, NULL), ['$.rule', '$.rule_display_name', '$.rule_description', '$.rule_expression']
    ) = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR'] THEN reply END AS document
    FROM model_replies WHERE task = 'rule'
)
SELECT reply_id, document IS NOT NULL AS accepted, document ->> 'rule' AS rule,
    document ->> 'rule_display_name' AS rule_display_name, document ->> 'rule_description' AS rule_description,
    regexp_replace(document ->> 'rule_expression', '^SELECT \* FROM (table|<table>) WHERE ', '') AS where_clause
FROM parsed
