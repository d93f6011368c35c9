WITH
slices AS (
    SELECT *, (SELECT max(date) FROM observations) AS last_day, unnest([1, 2, 3, 4]) AS slice_id
    FROM observations
),
fitted AS (
    SELECT
        *,
        if(date <= last_day - to_months(6 * slice_id), units, NULL) AS known,
        count(known) OVER sku AS n_known,
        avg(known) OVER sku AS mean,
        avg(known) OVER (PARTITION BY slice_id, sku_id, dayofweek(date)) AS weekday_mean,
        regr_intercept(known, t) OVER sku + t * regr_slope(known, t) OVER sku AS line
    FROM slices
    WHERE date <= last_day - to_months(6 * slice_id - 6)
    WINDOW sku AS (PARTITION BY slice_id, sku_id)
),
errors AS (
    SELECT
        slice_id, sku_id, unnest([1, 2, 3]) AS model_id,
        units - unnest([mean, coalesce(weekday_mean, mean), if(n_known > 1, line, mean)]) AS error
    FROM fitted
    WHERE known IS NULL AND n_known > 0
)
SELECT
    slice_id, model_id, count(DISTINCT sku_id) AS n_series, count(*) AS n,
    sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae,
    row_number() OVER (PARTITION BY slice_id ORDER BY rmse, model_id) AS rank
FROM errors
GROUP BY slice_id, model_id
