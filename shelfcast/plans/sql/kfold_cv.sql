SELECT
    warehouse, date, t % 5 AS fold, daily_demand AS actual,
    coalesce(avg(daily_demand) OVER same_weekday, avg(daily_demand) OVER any_day) AS prediction,
    actual - prediction AS residual
FROM split_panel
WHERE side = 'training'
WINDOW
    same_weekday AS (
        PARTITION BY warehouse, dayofweek(date) ORDER BY t % 5
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ),
    any_day AS (
        PARTITION BY warehouse ORDER BY t % 5 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
