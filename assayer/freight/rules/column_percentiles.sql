WITH limits(place, percentile, low, high) AS (
    VALUES (1, 1, 0, 10), (2, 25, 5, 30), (3, 50, 10, 50), (4, 75, 15, 50), (5, 99, 50, 120)
), measured AS (
    SELECT table_name, column_name, unnest([1, 2, 3, 4, 5]) AS place,
        quantile_cont(value::DOUBLE, [0.01, 0.25, 0.5, 0.75, 0.99]) FILTER (isfinite(value::DOUBLE)) AS quantiles
    FROM bronze_columns NATURAL LEFT JOIN bronze_cells
    WHERE column_name IN ('amount', 'weight_kg')
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, percentile, quantiles[place] AS observed,
    if(observed BETWEEN low AND high, 'Passed', 'Failed') AS status
FROM measured NATURAL JOIN limits
