WITH errors AS (
    SELECT sku_id, ['MEAN', 'SEASONAL_MEAN', 'LINEAR_TREND'][model_id] AS model_desc, actual - prediction AS error
    FROM baseline_calibration
    UNION ALL
    SELECT sku_id, unnest(['ENSEMBLE_MEAN', 'ENSEMBLE_MEDIAN']), actual - unnest([avg(prediction), median(prediction)])
    FROM baseline_calibration
    GROUP BY sku_id, date, actual
)
SELECT sku_id, model_desc, count(*) AS n, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
FROM errors
WHERE error IS NOT NULL
GROUP BY ALL
