SELECT
    warehouse, date, row_number() OVER by_date AS point_no, daily_demand,
    avg(daily_demand) OVER (by_date RANGE BETWEEN 14 PRECEDING AND 14 FOLLOWING) AS trend
FROM split_panel
WINDOW by_date AS (PARTITION BY warehouse ORDER BY t)
