SELECT warehouse, date, round_even(sum(order_demand), 0) AS daily_demand, count(*) AS n_lines
FROM all_kept_lines
WHERE origin = 'csv'
GROUP BY ALL
