WITH
fits AS (
    SELECT
        today.sku_id,
        max(today.date) AS last_day,
        arg_max(today.units, today.date) AS last_units,
        CASE
            WHEN count(eve.units) < 3 OR min(eve.units) = max(eve.units) THEN 'mean'
            WHEN abs(regr_slope(today.units, eve.units)) > 0.999 THEN 'naive'
            ELSE 'ar1'
        END AS status,
        CASE status WHEN 'mean' THEN avg(today.units) WHEN 'naive' THEN 0
            ELSE regr_intercept(today.units, eve.units) END AS intercept,
        CASE status WHEN 'mean' THEN 0 WHEN 'naive' THEN 1 ELSE regr_slope(today.units, eve.units) END AS phi
    FROM observations AS today LEFT JOIN observations AS eve ON eve.sku_id = today.sku_id AND eve.date = today.date - 1
    GROUP BY today.sku_id
),
steps AS (SELECT *, unnest(generate_series(1, 28))::INT AS step FROM fits)
SELECT
    sku_id, step, last_day + step AS date, status, intercept, phi,
    phi ** step * last_units + intercept * list_sum([phi ** k FOR k IN range(step)]) AS prediction
FROM steps
