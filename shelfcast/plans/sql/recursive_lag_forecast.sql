WITH RECURSIVE
sums AS (
    SELECT
        sum(eve.units ** 2) AS a, sum(eve.units * week.units) AS b, sum(week.units ** 2) AS c,
        sum(eve.units * today.units) AS u, sum(week.units * today.units) AS v,
        if(a * c - b * b > 1e-13 * (a + c) ** 2, a * c - b * b, NULL) AS determinant
    FROM observations AS today
    JOIN observations AS eve ON eve.sku_id = today.sku_id AND eve.date = today.date - 1
    JOIN observations AS week ON week.sku_id = today.sku_id AND week.date = today.date - 7
),
last_weeks AS (
    SELECT sku_id, max(date) - unnest([6, 5, 4, 3, 2, 1, 0]) AS day, arg_min(units, date) AS first_units
    FROM observations
    GROUP BY sku_id
),
paths AS (
    SELECT
        last_weeks.sku_id, 0 AS step, max(day) AS date, list(coalesce(units, first_units) ORDER BY day) AS recent,
        (SELECT coalesce((c * u - b * v) / determinant, 1) FROM sums) AS weight_1,
        (SELECT coalesce((a * v - b * u) / determinant, 0) FROM sums) AS weight_7
    FROM last_weeks ASOF LEFT JOIN observations ON last_weeks.sku_id = observations.sku_id AND day >= observations.date
    GROUP BY last_weeks.sku_id
    UNION ALL
    SELECT sku_id, step + 1, date + 1, list_append(recent[2:], weight_1 * recent[7] + weight_7 * recent[1]),
        weight_1, weight_7
    FROM paths
    WHERE step < 28
)
SELECT sku_id, step, date, recent[7] AS prediction, weight_1, weight_7 FROM paths WHERE step > 0
