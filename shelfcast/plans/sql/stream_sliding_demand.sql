WITH windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ordered_at) - to_minutes(unnest([0, 15, 30])) AS window_start
    FROM order_events
    WHERE received_at <= ordered_at + INTERVAL 24 HOUR
)
SELECT
    warehouse, window_start, window_start + INTERVAL 45 MINUTE AS window_end,
    count(*) AS n_orders, sum(quantity)::BIGINT AS demand
FROM windows
GROUP BY ALL
