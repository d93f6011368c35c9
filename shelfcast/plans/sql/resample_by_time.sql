SELECT
    warehouse, unit, date_trunc(unit, date)::DATE AS period_start,
    count(*) AS n_days, sum(daily_demand) AS total_demand, avg(daily_demand) AS mean_demand,
    max(daily_demand) AS max_demand
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS unit FROM panel)
GROUP BY ALL
