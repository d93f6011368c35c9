SELECT
    sku_id, date, units,
    (SELECT units FROM observations WHERE sku_id = today.sku_id AND date = today.date - 1) AS lag_1,
    (SELECT units FROM observations WHERE sku_id = today.sku_id AND date = today.date - 7) AS lag_7,
    (SELECT units FROM observations WHERE sku_id = today.sku_id AND date = today.date - 28) AS lag_28,
    (SELECT units FROM observations WHERE sku_id = today.sku_id AND date = today.date - 364) AS lag_364,
    lag(units) OVER by_date AS prev_units,
    lag(date) OVER by_date AS prev_date
FROM observations AS today
WINDOW by_date AS (PARTITION BY sku_id ORDER BY date)
