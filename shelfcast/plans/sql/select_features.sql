WITH
predictors AS (
    SELECT
        daily_demand, t AS day_number, year(date) AS year, quarter(date) AS quarter, month(date) AS month,
        day(date) AS day, dayofyear(date) AS yday, dayofweek(date) + 1 AS wday, 0 AS hour,
        (isodow(date) > 5)::INT AS weekend, (date IN (SELECT holiday_date FROM holidays))::INT AS holiday,
        COLUMNS('^(sin|cos)_')
    FROM split_panel JOIN waves USING (t)
    WHERE side = 'training'
),
scores AS (
    SELECT feature,
        if(min(x) < max(x) AND min(daily_demand) < max(daily_demand), corr(daily_demand, x) ** 2, NULL) AS score
    FROM (UNPIVOT predictors ON COLUMNS(* EXCLUDE (daily_demand)) INTO NAME feature VALUE x)
    GROUP BY feature
)
SELECT
    *,
    row_number() OVER (ORDER BY round(score, 13) DESC NULLS LAST, feature) AS rank,
    rank <= 5 AND score IS NOT NULL AS selected
FROM scores
