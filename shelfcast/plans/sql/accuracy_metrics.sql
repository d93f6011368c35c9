WITH naive AS (
    SELECT sku_id, avg(abs(change)) AS naive_mae
    FROM (
        SELECT sku_id, units - lag(units) OVER (PARTITION BY sku_id ORDER BY date) AS change
        FROM split_observations
        WHERE NOT held_out
    )
    GROUP BY sku_id
)
SELECT
    model_id,
    sku_id,
    count(*) AS n,
    avg((actual - prediction) ** 2) AS mse,
    sqrt(mse) AS rmse,
    avg(abs(actual - prediction)) AS mae,
    avg(100 * abs(actual - prediction) / nullif(abs(actual), 0)) AS mape,
    avg(200 * abs(actual - prediction) / nullif(abs(actual) + abs(prediction), 0)) AS smape,
    mae / nullif(naive_mae, 0) AS mase,
    if(min(actual) < max(actual), 1 - mse / var_pop(actual), NULL) AS r2
FROM baseline_calibration JOIN naive USING (sku_id)
GROUP BY model_id, sku_id, naive_mae
