WITH
errors AS (
    SELECT
        model_id, sku_id, abs(actual - prediction) AS error,
        if(date <= (SELECT max(date) FROM observations) - INTERVAL 6 MONTH, error, NULL) AS known
    FROM baseline_calibration
    WHERE prediction IS NOT NULL
),
widths AS (
    SELECT
        *,
        unnest(['normal', 'normal_per_series', 'quantile']) AS bounds,
        unnest([
            1.959964 * sqrt(avg(known ** 2) OVER (PARTITION BY model_id)),
            1.959964 * sqrt(avg(known ** 2) OVER (PARTITION BY model_id, sku_id)),
            quantile_cont(known, 0.95) OVER (PARTITION BY model_id)
        ]) AS half_width
    FROM errors
)
SELECT bounds, model_id, count(*) AS n, avg((error <= half_width + 1e-9)::INT) AS coverage,
    avg(half_width) AS mean_half_width
FROM widths
WHERE known IS NULL AND half_width IS NOT NULL
GROUP BY ALL
