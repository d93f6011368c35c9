WITH trimmed AS (
    SELECT
        *,
        quantile_cont(raw_pct_error, [0.25, 0.75]) OVER (PARTITION BY sku_id, plan_source) AS q,
        1.5 * (q[2] - q[1]) + 1e-9 AS reach,
        if(raw_pct_error BETWEEN q[1] - reach AND q[2] + reach, raw_pct_error, NULL) AS error
    FROM scored_plans
    WHERE raw_pct_error IS NOT NULL
)
SELECT
    sku_id, plan_source, count(*) AS n, count(error) AS n_inliers, avg(error) AS mean_error,
    if(n_inliers > 2, regr_slope(error, t), NULL) AS slope,
    sqrt(abs(regr_syy(error, t) / regr_sxx(error, t) - slope ** 2) / greatest(n_inliers - 2, 1)) AS slope_se,
    if(n_inliers > 2 AND max(error) - min(error) > 1e-9, regr_r2(error, t), NULL) AS r2
FROM trimmed
GROUP BY sku_id, plan_source
