SELECT
    model_id, ['MEAN', 'SEASONAL_MEAN', 'LINEAR_TREND'][model_id] AS model_desc,
    sku_id, date, actual, prediction, actual - prediction AS residual
FROM baseline_calibration
