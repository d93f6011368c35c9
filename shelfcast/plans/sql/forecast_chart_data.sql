WITH
predicted AS (
    SELECT
        *,
        if(warehouse IN ('Whse_A', 'Whse_C', 'Whse_J', 'Whse_S'), 'Warehouse ' || warehouse[6:], warehouse) AS facet,
        coalesce(
            avg(daily_demand) FILTER (side = 'training') OVER (PARTITION BY warehouse, dayofweek(date)),
            avg(daily_demand) FILTER (side = 'training') OVER (PARTITION BY warehouse)
        ) AS value
    FROM split_panel
),
bounded AS (
    SELECT *, 1.959964 * sqrt(avg((daily_demand - value) ** 2) OVER (PARTITION BY warehouse)) AS reach
    FROM predicted
    WHERE side = 'testing'
)
SELECT warehouse, facet, 'Model Value' AS legend, date, value, value - reach AS conf_lo, value + reach AS conf_hi
FROM bounded
UNION ALL
SELECT warehouse, facet, 'Actual Value', date, daily_demand, NULL, NULL FROM predicted
