WITH trends AS (
    SELECT *, avg(units) OVER (PARTITION BY sku_id ORDER BY t RANGE BETWEEN 17 PRECEDING AND 17 FOLLOWING) AS trend
    FROM observations
),
seasons AS (SELECT *, avg(units - trend) OVER (PARTITION BY sku_id, dayofweek(date)) AS season FROM trends),
parts AS (SELECT sku_id, date, units, trend, season, units - trend - season AS remainder FROM seasons),
quartiles AS (
    SELECT sku_id, quantile_cont(remainder, 0.25) AS q1, quantile_cont(remainder, 0.75) AS q3 FROM parts GROUP BY ALL
)
SELECT
    parts.*,
    CASE
        WHEN remainder > q3 + 1.5 * (q3 - q1) + 1e-6 THEN 'spike'
        WHEN remainder < q1 - 1.5 * (q3 - q1) - 1e-6 THEN 'dip'
        ELSE 'none'
    END AS anomaly
FROM parts JOIN quartiles USING (sku_id)
