SELECT
    *,
    CASE
        WHEN n_demands = 0 THEN 'none'
        WHEN 100 * n > 132 * n_demands THEN if(size_cv2 > 0.49, 'lumpy', 'intermittent')
        ELSE if(size_cv2 > 0.49, 'erratic', 'smooth')
    END AS pattern,
    pattern IN ('lumpy', 'intermittent') AS sparse
FROM (
    SELECT
        sku_id,
        count(*) AS n,
        count(demand) AS n_demands,
        n / nullif(n_demands, 0) AS mean_interval,
        var_pop(demand) / pow(avg(demand), 2) AS size_cv2
    FROM (SELECT sku_id, if(units > 0, units, NULL) AS demand FROM observations)
    GROUP BY sku_id
)
