WITH RECURSIVE
numbered AS MATERIALIZED (
    SELECT *, abs(observed - predicted) AS miss, count(observed) OVER earlier AS n_errors
    FROM scored_plans
    WINDOW earlier AS (PARTITION BY sku_id, plan_source ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
states(sku_id, plan_source, n_errors, multiple, scale) AS (
    -- 95% of normal errors lie within 1.96 standard deviations, each sqrt(pi / 2) mean absolute errors long.
    SELECT sku_id, plan_source, 1::BIGINT, 1.959963984540054 * sqrt(pi() / 2), miss
    FROM numbered
    WHERE n_errors = 0 AND miss IS NOT NULL
    UNION ALL
    SELECT
        sku_id,
        plan_source,
        n_errors + 1,
        greatest(multiple + if(miss <= multiple * scale + 1e-9, -0.025, 0.475), 0),
        scale + (miss - scale) / least(n_errors + 1, 20)
    FROM states JOIN numbered USING (sku_id, plan_source, n_errors)
    WHERE miss IS NOT NULL
)
SELECT
    sku_id, plan_source, date, n_errors, predicted,
    predicted - multiple * scale AS conf_lo, predicted + multiple * scale AS conf_hi,
    miss <= multiple * scale + 1e-9 AS covered
FROM numbered LEFT JOIN states USING (sku_id, plan_source, n_errors)
