WITH verdicts AS (
    SELECT table_name, column_name, regexp_extract(reply, '(?s)\{.*\}') AS text,
        if(text = '', '{"reason": "No anomaly detected", "severity": "Low"}', text) AS verdict
    FROM model_replies SEMI JOIN catalog_columns USING (table_name, column_name)
    WHERE task = 'anomaly'
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY received_at DESC, reply_id DESC) = 1
)
SELECT table_name AS "table", column_name AS "column",
    verdict ->> 'reason' AS reason, verdict ->> 'severity' AS severity,
    coalesce(try_cast(verdict ->> 'confidence_score' AS DOUBLE), 0) AS confidence_score
FROM verdicts
WHERE json_valid(verdict)
