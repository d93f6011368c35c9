SELECT
    warehouse, product_code, product_category, date, order_demand,
    month(date) AS month, year(date) AS year, dayofweek(date) + 1 AS week_day
FROM kept_lines
