WITH judged AS (
    SELECT
        warehouse,
        CASE
            WHEN coalesce(order_date, '') IN ('', 'NA') THEN 'missing_date'
            WHEN date IS NULL THEN 'bad_date'
            WHEN coalesce(quantity_text, '') IN ('', 'NA') THEN 'missing_quantity'
            WHEN order_demand IS NULL THEN 'bad_quantity'
            WHEN year(date) NOT BETWEEN 2012 AND 2016 THEN 'outside_years'
            WHEN order_demand <= 0 THEN 'not_positive'
            ELSE 'kept'
        END AS outcome
    FROM typed_lines
    WHERE origin = 'history'
)
SELECT warehouse, outcome, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY warehouse) AS share
FROM judged
GROUP BY warehouse, outcome
