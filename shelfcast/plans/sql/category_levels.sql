SELECT column_name, level, row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS code, count(*) AS n
FROM demand_orders UNPIVOT (level FOR column_name IN (warehouse, product_code, product_category))
GROUP BY column_name, level
