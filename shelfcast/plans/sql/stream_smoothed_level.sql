SELECT sku_id, count(*) AS n_obs, last_date, weighted_avg(units, 0.9 ** (last_date - date)) AS next_forecast
FROM (SELECT *, max(date) OVER (PARTITION BY sku_id) AS last_date FROM observations)
GROUP BY ALL
