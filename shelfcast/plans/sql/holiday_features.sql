SELECT
    *,
    date IN (SELECT holiday_date FROM holidays) AS is_holiday,
    (SELECT string_agg(DISTINCT holiday_name, '; ' ORDER BY holiday_name) FROM holidays WHERE holiday_date = date)
        AS holiday_names,
    date - (SELECT max(holiday_date) FROM holidays WHERE holiday_date <= date) AS days_since,
    (SELECT min(holiday_date) FROM holidays WHERE holiday_date >= date) - date AS days_until
FROM panel
