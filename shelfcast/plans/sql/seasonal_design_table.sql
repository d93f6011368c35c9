WITH levels AS (
    SELECT
        *,
        if(bool_or(side = 'training') OVER (PARTITION BY month(date)), month(date), 0) AS known_month,
        if(bool_or(side = 'training') OVER (PARTITION BY dayofweek(date)), dayofweek(date) + 1, 0) AS known_wday
    FROM split_panel
)
SELECT
    warehouse, date, side, daily_demand,
    signatures.* EXCLUDE (moment, month_xts, month_lbl, hour, minute, second, hour12, am_pm, wday_xts, wday_lbl),
    waves.* EXCLUDE (t),
    (known_month = 2)::INT AS month_2,
    (known_month = 3)::INT AS month_3,
    (known_month = 4)::INT AS month_4,
    (known_month = 5)::INT AS month_5,
    (known_month = 6)::INT AS month_6,
    (known_month = 7)::INT AS month_7,
    (known_month = 8)::INT AS month_8,
    (known_month = 9)::INT AS month_9,
    (known_month = 10)::INT AS month_10,
    (known_month = 11)::INT AS month_11,
    (known_month = 12)::INT AS month_12,
    (known_wday = 2)::INT AS wday_2,
    (known_wday = 3)::INT AS wday_3,
    (known_wday = 4)::INT AS wday_4,
    (known_wday = 5)::INT AS wday_5,
    (known_wday = 6)::INT AS wday_6,
    (known_wday = 7)::INT AS wday_7
FROM levels JOIN signatures ON moment = date JOIN waves ON waves.t = levels.t
