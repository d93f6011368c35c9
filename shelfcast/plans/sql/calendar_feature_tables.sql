WITH sides AS (
    SELECT warehouse, date, side, daily_demand FROM split_panel
    UNION ALL
    SELECT warehouse, unnest(generate_series(max(date) + 1, max(date) + INTERVAL 6 MONTH, INTERVAL 1 DAY))::DATE,
        'future', NULL
    FROM panel
    GROUP BY warehouse
)
SELECT * EXCLUDE (moment) FROM sides JOIN signatures ON moment = date
