WITH
ends AS (SELECT sku_id, min(t) AS first_t, max(t) AS last_t, max(date) AS date FROM observations GROUP BY sku_id),
origins AS (SELECT sku_id, unnest(generate_series(last_t, first_t, -7)) AS origin FROM ends),
recent AS (
    SELECT sku_id, origin, (t - origin + 28) % 7 AS weekday, units
    FROM (SELECT *, unnest(generate_series(origin - 27, origin)) AS t FROM origins)
    JOIN observations USING (sku_id, t)
),
lead_days AS (
    SELECT sku_id, origin, mean, origin + step AS t, step % 7 AS weekday
    FROM (SELECT sku_id, origin, avg(units) AS mean FROM recent GROUP BY ALL), generate_series(1, 14) AS steps(step)
),
totals AS (
    SELECT
        sku_id,
        origin,
        count(units) AS observed_days,
        sum(coalesce(weekday_mean, mean)) AS total,
        14 * avg(units - coalesce(weekday_mean, mean)) AS miss
    FROM lead_days
    LEFT JOIN (SELECT sku_id, origin, weekday, avg(units) AS weekday_mean FROM recent GROUP BY ALL)
        USING (sku_id, origin, weekday)
    LEFT JOIN observations USING (sku_id, t)
    GROUP BY sku_id, origin
),
ranked AS (
    SELECT
        sku_id,
        date,
        arg_max(total, origin) AS expected,
        list(miss ORDER BY miss) FILTER (origin + 14 <= last_t AND observed_days >= 7) AS misses
    FROM totals JOIN ends USING (sku_id)
    GROUP BY sku_id, date
)
SELECT
    sku_id, date, coalesce(len(misses), 0) AS n_errors, expected,
    misses[(19 * (n_errors + 1) + 19) // 20] AS safety_stock, expected + safety_stock AS reorder_point
FROM ranked
