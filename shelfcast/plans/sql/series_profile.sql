SELECT
    warehouse,
    min(date) AS first_date,
    max(date) AS last_date,
    count(*) AS n_days,
    last_date - first_date + 1 - n_days AS missing_days,
    avg(daily_demand) AS mean_demand,
    stddev_samp(daily_demand) AS sd_demand,
    sd_demand / nullif(mean_demand, 0) AS variation,
    max(daily_demand) AS peak_demand,
    first(date ORDER BY daily_demand DESC, date) AS peak_date,
    count(*) FILTER (daily_demand > q[2] + 1.5 * (q[2] - q[1])) AS spike_days
FROM (SELECT *, quantile_cont(daily_demand, [0.25, 0.75]) OVER (PARTITION BY warehouse) AS q FROM panel)
GROUP BY warehouse
