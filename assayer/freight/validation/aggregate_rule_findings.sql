WITH specs AS (
    SELECT *, regexp_extract(rule, '^expect_column_(.*)_to_be_between$', 1) AS kind,
        try_cast(argument AS DOUBLE) AS share, CASE
            WHEN type_name IS NULL THEN 'Schema'
            WHEN NOT is_numeric AND kind != 'proportion_of_unique_values' THEN 'Error'
            WHEN kind = 'quantile_values' AND (share BETWEEN 0 AND 1) IS NOT TRUE THEN 'Error'
        END AS broken
    FROM rule_specs NATURAL LEFT JOIN bronze_columns
    WHERE kind IN ('min', 'max', 'mean', 'sum', 'stdev', 'quantile_values', 'proportion_of_unique_values')
), gathered AS (
    SELECT table_name, column_name, count(DISTINCT value) / count(*) AS proportion,
        list(number ORDER BY number) FILTER (isfinite(number)) AS numbers
    FROM (SELECT *, try_cast(value AS DOUBLE) AS number FROM bronze_cells) GROUP BY ALL
), measured AS (
    SELECT *, (len(numbers) - 1) * share + 1 AS place, CASE if(broken IS NULL, kind, NULL)
        WHEN 'min' THEN list_min(numbers)
        WHEN 'max' THEN list_max(numbers)
        WHEN 'mean' THEN list_avg(numbers)
        WHEN 'sum' THEN list_sum(numbers)
        WHEN 'stdev' THEN list_stddev_samp(numbers)
        WHEN 'proportion_of_unique_values' THEN proportion
        WHEN 'quantile_values'
            THEN numbers[floor(place)::INT] + (numbers[ceil(place)::INT] - numbers[floor(place)::INT]) * (place % 1)
    END AS observed, CASE
        WHEN observed IS NULL THEN coalesce(broken, 'Unknown')
        WHEN observed < min_value OR observed > max_value THEN 'Aggregate'
    END AS failure_type
    FROM specs NATURAL LEFT JOIN gathered
)
SELECT spec_id, observed, if(failure_type IS NULL, 'Passed', 'Failed') AS status, failure_type FROM measured
