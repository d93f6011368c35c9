SELECT event_id, signatures.* EXCLUDE (moment)
FROM (SELECT DISTINCT event_id, ordered_at FROM order_feed) LEFT JOIN signatures ON moment = ordered_at
