WITH batches AS (
    SELECT
        *,
        CASE
            WHEN received_on < DATE '2016-07-01' THEN 1
            WHEN received_on <= DATE '2016-09-30' THEN 2
            WHEN received_on <= DATE '2016-12-31' THEN 3
            ELSE 4
        END AS batch
    FROM kept_lines
)
SELECT
    warehouse, date, round_even(sum(order_demand), 0) AS daily_demand, count(*) AS n_lines,
    min(batch) AS first_batch, max(batch) AS last_batch
FROM batches
GROUP BY ALL
