WITH
hours AS (SELECT warehouse, date_trunc('hour', ordered_at) AS hour_start, quantity FROM order_events),
grid AS (
    SELECT warehouse, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hours
    GROUP BY warehouse
)
SELECT warehouse, hour_start, count(quantity) AS n_orders, coalesce(sum(quantity), 0)::BIGINT AS demand
FROM (FROM hours UNION ALL BY NAME FROM grid)
GROUP BY ALL
