WITH errors AS (
    SELECT sku_id, step, count(*) AS n, list_sort(list(units - prediction)) AS sorted
    FROM rolling_forecasts JOIN observations USING (sku_id, t)
    GROUP BY sku_id, step
)
SELECT
    sku_id,
    DATE '1970-01-01' + t::INT AS date,
    step,
    coalesce(n, 0) AS n_errors,
    prediction,
    prediction + sorted[(n + 1) // 20] AS p05,
    prediction + sorted[(n + 1) // 4] AS p25,
    prediction + sorted[(n + 2) // 2] AS p50,
    prediction + sorted[(3 * (n + 1) + 3) // 4] AS p75,
    prediction + sorted[(19 * (n + 1) + 19) // 20] AS p95
FROM rolling_forecasts LEFT JOIN errors USING (sku_id, step)
WHERE origin = last
