WITH widths AS (
    SELECT sku_id, plan_source, count(observed) AS n, quantile_cont(abs(observed - predicted), 0.95) AS half_width
    FROM scored_plans
    WHERE date <= DATE '2016-11-30'
    GROUP BY ALL
)
SELECT
    sku_id, plan_source, date, coalesce(n, 0) AS n_calibration, predicted,
    predicted - half_width AS conf_lo, predicted + half_width AS conf_hi,
    observed BETWEEN conf_lo - 1e-9 AND conf_hi + 1e-9 AS covered
FROM scored_plans LEFT JOIN widths USING (sku_id, plan_source)
WHERE date > DATE '2016-11-30'
