WITH RECURSIVE weights AS (
    SELECT depot_code, weight_kg AS weight FROM parcel_scans WHERE isfinite(weight_kg)
), passes AS (
    SELECT depot_code, 0 AS rounds, count(*) AS total, list(weight) AS kept,
        avg(weight) AS mean, coalesce(stddev_samp(weight), 0) AS deviation
    FROM weights GROUP BY depot_code
    UNION ALL
    SELECT depot_code, rounds + 1, total, remaining, list_avg(remaining), coalesce(list_stddev_samp(remaining), 0)
    FROM (SELECT *, list_filter(kept, lambda weight: abs(weight - mean) <= 3 * deviation) AS remaining FROM passes)
    WHERE deviation > 0 AND len(remaining) < len(kept)
)
SELECT depot_code, rounds, len(kept) AS kept_count, total - len(kept) AS removed_count,
    list_min(kept) AS kept_min, list_max(kept) AS kept_max, mean AS kept_mean
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY depot_code)
