WITH
lines AS (SELECT *, date_trunc('month', date)::DATE AS month, max(month) OVER () AS last_month FROM kept_lines),
empty_months AS (
    SELECT warehouse, product_code, last_month,
        unnest(generate_series(min(month), last_month, INTERVAL 1 MONTH))::DATE, 0
    FROM lines
    GROUP BY warehouse, product_code, last_month
),
histories AS (
    SELECT
        warehouse, product_code, month, sum(order_demand) AS total,
        (last_month + to_months(unnest([1, 2, 3, 4, 5, 6])))::DATE AS month_start
    FROM (SELECT warehouse, product_code, last_month, month, order_demand FROM lines UNION ALL FROM empty_months)
    GROUP BY warehouse, product_code, last_month, month
)
SELECT
    warehouse, product_code, month_start, count(*) AS n_months,
    coalesce(avg(total) FILTER (month(month) = month(month_start)), avg(total)) AS prediction
FROM histories
GROUP BY ALL
