WITH
grid AS (SELECT sku_id, unnest(generate_series(min(t), max(t))) AS t FROM observations GROUP BY sku_id),
histories AS (
    SELECT
        grid.sku_id, max(date) AS last_day, avg(units) FILTER (seen.t = grid.t) AS mean,
        list(units ORDER BY grid.t) AS days,
        list_avg(days[:7]) AS first_level
    FROM grid ASOF JOIN observations AS seen ON grid.sku_id = seen.sku_id AND grid.t >= seen.t
    GROUP BY grid.sku_id
),
-- A state is the level, the trend and the seven seasons, the next day's first.
smoothed AS (
    SELECT
        * EXCLUDE (days),
        if(len(days) < 14, 'mean', 'fitted') AS status,
        list_reduce(
            [[first_level, 0] || [y - first_level FOR y IN days[:7]]] || [[y] FOR y IN days[8:]],
            lambda s, y: [s[1] + s[2] + 0.2 * (y[1] - s[1] - s[2] - s[3]), s[2] + 0.002 * (y[1] - s[1] - s[2] - s[3])]
                || s[4:] || [s[3] + 0.1 * (y[1] - s[1] - s[2] - s[3])]
        ) AS state
    FROM histories
),
steps AS (SELECT *, unnest(generate_series(1, 28))::INT AS step FROM smoothed)
SELECT
    sku_id, step, last_day + step AS date, status,
    if(status = 'mean', mean, state[1] + step * state[2] + state[3 + (step - 1) % 7]) AS prediction
FROM steps
