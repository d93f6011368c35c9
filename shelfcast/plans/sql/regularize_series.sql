WITH grid AS (
    SELECT sku_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM observations
    GROUP BY sku_id
)
SELECT
    grid.*,
    if(seen.date = grid.date, seen.units, NULL) AS units,
    if(seen.date = grid.date, seen.units, 0) AS units_zero,
    seen.units AS units_carried,
    seen.date < grid.date AS is_gap
FROM grid ASOF JOIN observations AS seen ON grid.sku_id = seen.sku_id AND grid.date >= seen.date
