WITH errors AS (
    SELECT
        sku_id,
        step,
        count(*) AS n_errors,
        list_sort(list(abs(units - prediction)))[(19 * (count(*) + 1) + 19) // 20] AS half_width
    FROM rolling_forecasts JOIN observations USING (sku_id, t)
    GROUP BY sku_id, step
)
SELECT
    sku_id,
    DATE '1970-01-01' + t::INT AS date,
    step,
    coalesce(n_errors, 0) AS n_errors,
    prediction,
    prediction - half_width AS conf_lo,
    prediction + half_width AS conf_hi
FROM rolling_forecasts LEFT JOIN errors USING (sku_id, step)
WHERE origin = last
