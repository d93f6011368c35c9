WITH
slots AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ordered_at) AS slot, max(slot) OVER (PARTITION BY warehouse) AS last_slot
    FROM order_events
),
steps AS (
    SELECT *, last_slot + to_minutes(15 * step) AS slot_start
    FROM (SELECT *, unnest([1, 2, 3]) AS step FROM slots)
)
SELECT
    warehouse, step, slot_start,
    sum(if(slot::TIME = slot_start::TIME AND slot >= slot_start - INTERVAL 28 DAY, quantity, 0)) / 28 AS prediction
FROM steps
GROUP BY ALL
