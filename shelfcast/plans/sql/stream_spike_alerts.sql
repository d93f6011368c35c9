WITH fenced AS (
    SELECT
        *,
        quantile_cont(if(year(date) < 2016, daily_demand, NULL), [0.25, 0.75]) OVER (PARTITION BY warehouse) AS q,
        q[2] + 1.5 * (q[2] - q[1]) AS fence
    FROM panel
)
SELECT * EXCLUDE (q), daily_demand - fence AS excess FROM fenced WHERE year(date) = 2016 AND daily_demand > fence
