WITH
days AS (
    SELECT
        warehouse, product_category, date,
        if(date > max(date) OVER () - INTERVAL 12 MONTH, 'testing', 'training') AS side,
        round_even(sum(order_demand), 0) AS demand
    FROM kept_lines
    GROUP BY warehouse, product_category, date
),
levels AS (
    SELECT DISTINCT unnest([1, 2]) AS column_no, unnest([warehouse, product_category]) AS level
    FROM days
    WHERE side = 'training'
),
slots AS (
    SELECT *, row_number() OVER (ORDER BY column_no, level) - 1 AS slot
    FROM (FROM levels QUALIFY level > min(level) OVER (PARTITION BY column_no))
)
SELECT
    days.*,
    (SELECT slot FROM slots WHERE column_no = 1 AND level = warehouse) AS warehouse_slot,
    (SELECT slot FROM slots WHERE column_no = 2 AND level = product_category) AS category_slot,
    (SELECT count(*) FROM slots) AS width
FROM days
