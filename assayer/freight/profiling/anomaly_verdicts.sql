WITH cells AS (
    SELECT *, CASE WHEN is_numeric AND isfinite(try_cast(value AS DOUBLE)) THEN value::DOUBLE END AS number,
        count(*) OVER (PARTITION BY table_name, column_name, value) AS frequency
    FROM bronze_cells NATURAL JOIN bronze_columns
), profiles AS (
    SELECT table_name, column_name, count(*) AS n, count(DISTINCT value) AS different,
        quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.75) AS q3, 1.5 * (q3 - q1) AS reach
    FROM cells GROUP BY table_name, column_name
), shares AS (
    SELECT table_name, column_name, count(*) FILTER (value IS NULL) / n AS missing,
        count(*) FILTER (reach > 0 AND (number < q1 - reach - 1e-9 OR number > q3 + reach + 1e-9)) / n AS outlying,
        count(value) FILTER (is_text AND different <= 1000 AND 2 * different < n AND 1000 * frequency < n) / n AS rare,
        greatest(missing, outlying, rare) AS share
    FROM cells NATURAL JOIN profiles GROUP BY table_name, column_name, n
)
SELECT table_name AS "table", column_name AS "column",
    CASE share WHEN 0 THEN 'No anomaly detected' WHEN missing THEN 'nulls' WHEN outlying THEN 'outliers'
        ELSE 'unusual values' END AS reason,
    share, CASE WHEN share < 0.01 THEN 'Low' WHEN share < 0.05 THEN 'Medium' ELSE 'High' END AS severity,
    if(share = 0, 0, share / (missing + outlying + rare)) AS confidence_score
FROM shares
