WITH
ends AS (
    SELECT sku_id, max(date) AS last_day,
        coalesce(list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2], 1) AS step_days
    FROM (SELECT *, date - lag(date) OVER (PARTITION BY sku_id ORDER BY date) AS gap FROM observations)
    GROUP BY sku_id
),
steps AS (
    SELECT *, unnest(generate_series(1, ((last_day + INTERVAL 6 MONTH)::DATE - last_day) // step_days)) AS step_no
    FROM ends
)
SELECT sku_id, last_day + (step_no * step_days)::INT AS date, step_no, step_days FROM steps
