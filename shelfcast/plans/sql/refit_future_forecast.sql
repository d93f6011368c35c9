WITH
uses AS (
    SELECT 'calibration' AS purpose, warehouse, date, daily_demand, if(side = 'training', daily_demand, NULL) AS known
    FROM split_panel
    UNION ALL
    SELECT 'forecast', warehouse, date, daily_demand, daily_demand FROM panel
    UNION ALL
    SELECT 'forecast', warehouse,
        unnest(generate_series(max(date) + 1, max(date) + INTERVAL 6 MONTH, INTERVAL 1 DAY))::DATE, NULL, NULL
    FROM panel
    GROUP BY warehouse
),
fitted AS (
    SELECT
        *,
        date - DATE '2014-01-01' AS t,
        avg(known) OVER series AS mean,
        coalesce(avg(known) OVER (PARTITION BY purpose, warehouse, dayofweek(date)), mean) AS weekday_mean,
        CASE
            WHEN count(known) OVER series > 1
                THEN regr_intercept(known, t) OVER series + t * regr_slope(known, t) OVER series
            ELSE mean
        END AS line
    FROM uses
    WINDOW series AS (PARTITION BY purpose, warehouse)
),
predicted AS (
    SELECT
        *,
        unnest([1, 2]) AS model_id,
        unnest(['SEASONAL_MEAN', 'LINEAR_TREND']) AS model_desc,
        unnest([weekday_mean, line]) AS value
    FROM fitted
    WHERE known IS NULL
),
bounded AS (
    SELECT *, 1.959964 * sqrt(avg((daily_demand - value) ** 2) OVER (PARTITION BY model_id)) AS reach
    FROM predicted
)
SELECT
    model_id || '_' || model_desc AS legend, warehouse, date, 'prediction' AS key, model_id, model_desc,
    value, value - reach AS conf_lo, value + reach AS conf_hi
FROM bounded
WHERE purpose = 'forecast'
UNION ALL
SELECT 'ACTUAL', warehouse, date, 'actual', NULL, 'ACTUAL', daily_demand, NULL, NULL FROM panel
