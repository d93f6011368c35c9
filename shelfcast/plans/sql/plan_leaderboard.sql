WITH common_days AS (
    SELECT *, observed - predicted AS error
    FROM scored_plans
    QUALIFY count(observed) OVER (PARTITION BY sku_id, date) = count(DISTINCT plan_source) OVER (PARTITION BY sku_id)
)
SELECT
    sku_id, plan_source, count(*) AS n, avg(error ** 2) AS mse, sqrt(mse) AS rmse, avg(abs(error)) AS mae,
    avg(error) AS bias,
    row_number() OVER (PARTITION BY sku_id ORDER BY round_even(mse, 6), plan_source) AS rank
FROM common_days
GROUP BY sku_id, plan_source
