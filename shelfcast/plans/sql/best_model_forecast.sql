WITH
scores AS (SELECT sku_id, model_id, avg((actual - prediction) ** 2) AS mse FROM baseline_calibration GROUP BY ALL),
choices AS (
    SELECT sku_id, min(model_id) AS choice, sqrt(arg_min(mse, model_id)) AS test_rmse
    FROM (SELECT *, min(mse) OVER (PARTITION BY sku_id) AS lowest FROM scores)
    WHERE mse - lowest <= 1e-9 * (1 + lowest)
    GROUP BY sku_id
),
days AS (
    SELECT
        sku_id,
        unnest(generate_series(max(date) + 1, max(date) + INTERVAL 6 MONTH, INTERVAL 1 DAY))::DATE AS date,
        avg(units) AS mean,
        avg(t) AS mean_t,
        regr_slope(units, t) AS slope
    FROM observations
    GROUP BY sku_id
),
weekdays AS (SELECT sku_id, dayofweek(date) AS wday, avg(units) AS weekday_mean FROM observations GROUP BY ALL)
SELECT
    sku_id, date, coalesce(choice, 1) AS model_id, test_rmse,
    [mean, coalesce(weekday_mean, mean), mean + slope * (date - DATE '1970-01-01' - mean_t)][model_id] AS prediction
FROM (SELECT *, dayofweek(date) AS wday FROM days) LEFT JOIN choices USING (sku_id)
    LEFT JOIN weekdays USING (sku_id, wday)
