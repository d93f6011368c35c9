SELECT
    warehouse, season, level, count(*) AS n, avg(daily_demand) AS mean_demand,
    quantile_cont(daily_demand, 0.25) AS q1, median(daily_demand) AS median, quantile_cont(daily_demand, 0.75) AS q3
FROM (
    SELECT
        *,
        unnest(['weekday', 'month', 'quarter']) AS season,
        unnest([dayofweek(date) + 1, month(date), quarter(date)]) AS level
    FROM panel
)
GROUP BY ALL
