WITH days AS (
    SELECT
        sku_id,
        unnest(generate_series(max(date) + 1, max(date) + INTERVAL 6 MONTH, INTERVAL 1 DAY))::DATE AS date,
        count(*) AS n_obs,
        if(count(*) > 1, regr_slope(units, t), 0) AS slope,
        avg(units) AS mean,
        avg(t) AS mean_t
    FROM observations
    GROUP BY sku_id
)
SELECT
    sku_id, date, if(n_obs > 1, 'fitted', 'flat') AS status, n_obs, slope,
    mean + slope * (date - DATE '1970-01-01' - mean_t) AS prediction
FROM days
UNION ALL
SELECT DISTINCT sku_id, NULL::DATE, 'no_data', 0, NULL, NULL FROM sku_demand ANTI JOIN observations USING (sku_id)
