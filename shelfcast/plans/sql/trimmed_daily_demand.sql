WITH fenced AS (
    SELECT
        *,
        quantile_cont(order_demand, [0.25, 0.75]) OVER (PARTITION BY warehouse) AS q,
        q[1] - 1.5 * (q[2] - q[1]) AS fence_lo,
        q[2] + 1.5 * (q[2] - q[1]) AS fence_hi,
        order_demand BETWEEN fence_lo AND fence_hi AS inlier
    FROM kept_lines
)
SELECT
    warehouse, date, count(*) AS n_lines, count(*) FILTER (NOT inlier) AS n_outliers,
    round_even(sum(if(inlier, order_demand, 0)), 0) AS trimmed_demand, fence_lo, fence_hi
FROM fenced
GROUP BY ALL
