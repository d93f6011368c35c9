SELECT
    sku_id, date, units,
    count(units) OVER last_7 AS n_7,
    sum(units) OVER last_7 AS sum_7,
    avg(units) OVER last_7 AS mean_7,
    stddev_samp(units) OVER last_7 AS sd_7,
    min(units) OVER last_7 AS min_7,
    max(units) OVER last_7 AS max_7,
    count(units) OVER last_28 AS n_28,
    sum(units) OVER last_28 AS sum_28,
    avg(units) OVER last_28 AS mean_28,
    stddev_samp(units) OVER last_28 AS sd_28,
    min(units) OVER last_28 AS min_28,
    max(units) OVER last_28 AS max_28
FROM observations
WINDOW
    last_7 AS (PARTITION BY sku_id ORDER BY t RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
    last_28 AS (PARTITION BY sku_id ORDER BY t RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
