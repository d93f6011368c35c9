WITH RECURSIVE passes AS (
    SELECT 0 AS pass, warehouse, date, daily_demand, daily_demand AS trend, 1::DOUBLE AS robust_weight FROM panel
    UNION ALL
    (
        WITH
        weighted AS (
            SELECT
                * EXCLUDE (robust_weight),
                6 * median(abs(daily_demand - trend)) OVER (PARTITION BY warehouse) AS s,
                if(pass = 0, 1, pow(greatest(0, 1 - pow((daily_demand - trend) / s, 2)), 2)) AS robust
            FROM passes
            QUALIFY pass = 0 OR (pass < 3 AND s >= 1e-6)
        ),
        neighbours AS (
            SELECT
                own.*,
                other.date - own.date AS x,
                other.daily_demand AS y,
                other.robust * pow(1 - pow(abs(x) / 91, 3), 3) AS w,
                sum(w * x) OVER point / sum(w) OVER point AS mean_x,
                sum(w * y) OVER point / sum(w) OVER point AS mean_y
            FROM weighted AS own
            JOIN weighted AS other
                ON own.warehouse IS NOT DISTINCT FROM other.warehouse AND abs(other.date - own.date) < 91
            WINDOW point AS (PARTITION BY own.warehouse, own.date)
        )
        SELECT
            pass + 1,
            warehouse,
            date,
            daily_demand,
            if(
                count(*) FILTER (w > 0) < 2,
                trend,
                mean_y - mean_x * sum(w * (x - mean_x) * (y - mean_y)) / sum(w * (x - mean_x) * (x - mean_x))
            ),
            robust
        FROM neighbours
        GROUP BY pass, warehouse, date, daily_demand, trend, robust, mean_x, mean_y
    )
)
SELECT warehouse, date, daily_demand, trend, robust_weight
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY warehouse)
