-- Each smoothed quantity is written out as a sum of its inputs with falling weights.
WITH
numbered AS (
    SELECT sku_id, whole, units, row_number() OVER (fit ORDER BY date) AS number, count(*) OVER fit AS n
    FROM split_observations, (VALUES (false), (true)) AS fits(whole)
    WHERE whole OR NOT held_out
    WINDOW fit AS (PARTITION BY sku_id, whole)
),
demands AS (
    SELECT
        *,
        number - lag(number, 1, 0) OVER (fit ORDER BY number) AS waited,
        if(waited = number, 1, 0.1) * pow(0.9, row_number() OVER (fit ORDER BY number DESC) - 1) AS weight
    FROM numbered
    WHERE units > 0
    WINDOW fit AS (PARTITION BY sku_id, whole)
),
states AS (
    SELECT
        sku_id,
        whole,
        100 * any_value(n) > 132 * count(*) AS sparse,
        sum(weight * units) AS size,
        sum(weight * waited) AS spacing,
        sum(if(waited = number, 1 / number, 0.1) * pow(0.9, n - number)) AS chance
    FROM demands
    GROUP BY sku_id, whole
),
rates AS (SELECT *, unnest(['CROSTON', 'TSB']) AS method, unnest([size / spacing, size * chance]) AS rate FROM states),
scores AS (
    SELECT sku_id, method, sqrt(avg(pow(greatest(units, 0) - rate, 2))) AS test_rmse
    FROM rates JOIN split_observations USING (sku_id)
    WHERE held_out AND NOT whole
    GROUP BY sku_id, method
)
SELECT sku_id, method, test_rmse, rate AS prediction
FROM rates LEFT JOIN scores USING (sku_id, method)
WHERE whole AND sparse
