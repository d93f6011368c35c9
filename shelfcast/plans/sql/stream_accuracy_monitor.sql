SELECT
    plan_source,
    date_trunc('week', date)::DATE AS week_start,
    count(*) AS n,
    count(*) FILTER (abs(round_even(raw_pct_error, 2)) <= 5) AS n_passed,
    count(*) FILTER (abs(round_even(raw_pct_error, 2)) > 5) AS n_failed,
    count(*) FILTER (observed = 0) AS n_zero,
    avg(abs(observed - predicted)) AS mae,
    sqrt(avg((observed - predicted) ** 2)) AS rmse
FROM scored_plans
WHERE observed IS NOT NULL
GROUP BY ALL
