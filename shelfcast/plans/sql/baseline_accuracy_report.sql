WITH errors AS (
    SELECT
        *,
        avg(daily_demand) FILTER (side = 'training') OVER (PARTITION BY warehouse, dayofweek(date)) AS predicted,
        abs(round_even((daily_demand - predicted) / nullif(daily_demand, 0) * 100, 2)) AS error
    FROM split_panel
)
SELECT
    warehouse,
    CASE WHEN error <= 5 THEN 'Passed' WHEN error > 5 THEN 'Failed' END AS verdict,
    count(*) AS n,
    round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 1000 AS share
FROM errors
WHERE side = 'testing'
GROUP BY warehouse, verdict
