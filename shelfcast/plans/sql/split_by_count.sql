SELECT
    event_id, warehouse, ordered_at, quantity,
    CASE
        WHEN dense_rank() OVER (ORDER BY ordered_at DESC)
            <= (SELECT count(DISTINCT ordered_at) * 3 // 10 FROM order_events)
        THEN 'testing'
        ELSE 'training'
    END AS side
FROM order_events
