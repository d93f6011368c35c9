WITH
histories AS (
    SELECT sku_id, list([units, 0] ORDER BY date) AS points, unnest(range(10, 100, 10)) AS alpha_pct
    FROM observations
    GROUP BY sku_id
    HAVING count(*) >= 2
),
-- A state is the level and the summed squared error.
smoothed AS (
    SELECT
        sku_id, alpha_pct, len(points) - 1 AS n,
        list_reduce(points, lambda s, y: [s[1] + alpha_pct / 100 * (y[1] - s[1]), s[2] + (y[1] - s[1]) ** 2]) AS state
    FROM histories
),
scores AS (
    SELECT sku_id, alpha_pct, state[2] / n AS mse, state[1] AS next_forecast,
        min(mse) OVER (PARTITION BY sku_id) AS lowest
    FROM smoothed
)
SELECT
    * EXCLUDE (lowest),
    alpha_pct = min(alpha_pct) FILTER (mse - lowest <= 1e-9 * (1 + lowest)) OVER (PARTITION BY sku_id) AS chosen
FROM scores
