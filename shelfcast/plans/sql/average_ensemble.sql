SELECT
    sku_id, date, count(*) AS n_sources, avg(predicted) AS mean_units, median(predicted) AS median_units,
    weighted_avg(predicted, if(plan_source = 'planner', 2, 1)) AS weighted_units
FROM current_plans
GROUP BY ALL
