-- The terms that the other definitions use. This clause is put in front of each of them.
WITH
csv_records AS (
    SELECT
        line_text,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){5}') AS whole,
        [
            nullif(nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''), 'NA')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM order_csv_lines
    WHERE trim(line_text) <> '' AND line_text <> 'Warehouse,Product_Code,Product_Category,Date,Order_Demand'
),
raw_lines AS NOT MATERIALIZED (
    SELECT 'history' AS origin, warehouse, product_code, product_category, order_date, order_demand, received_on
    FROM demand_orders
    UNION ALL
    SELECT 'csv', fields[1], fields[2], fields[3], fields[4], fields[5], NULL FROM csv_records WHERE whole
),
typed_lines AS NOT MATERIALIZED (
    SELECT
        * EXCLUDE (order_demand, signed),
        order_demand AS quantity_text,
        if(regexp_full_match(order_date, '\d{4}/\d\d?/\d\d?'), try_strptime(order_date, '%Y/%m/%d')::DATE, NULL)
            AS date,
        CASE
            WHEN regexp_full_match(signed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(signed AS DOUBLE))
            THEN try_cast(signed AS DOUBLE)
        END AS order_demand
    FROM (SELECT *, trim(replace(replace(order_demand, '(', '-'), ')', ''), ' ') AS signed FROM raw_lines)
),
all_kept_lines AS NOT MATERIALIZED (FROM typed_lines WHERE year(date) BETWEEN 2012 AND 2016 AND order_demand > 0),
kept_lines AS (FROM all_kept_lines WHERE origin = 'history'),
panel AS (SELECT warehouse, date, round_even(sum(order_demand), 0) AS daily_demand FROM kept_lines GROUP BY ALL),
split_panel AS (
    SELECT
        *,
        date - DATE '1970-01-01' AS t,
        (max(date) OVER () - INTERVAL 12 MONTH)::DATE AS cutoff,
        if(date > cutoff, 'testing', 'training') AS side
    FROM panel
),
observations AS (
    SELECT DISTINCT sku_id, demand_date AS date, units, demand_date - DATE '1970-01-01' AS t
    FROM sku_demand
    WHERE isfinite(units)
),
split_observations AS (SELECT *, date > max(date) OVER () - INTERVAL 12 MONTH AS held_out FROM observations),
baseline_calibration AS (
    SELECT
        sku_id,
        date,
        units AS actual,
        unnest([1, 2, 3]) AS model_id,
        unnest([mean, coalesce(weekday_mean, mean), if(n > 1, mean + slope * (t - mean_t), mean)]) AS prediction
    FROM (
        SELECT
            *,
            if(held_out, NULL, units) AS known,
            count(known) OVER sku AS n,
            avg(known) OVER sku AS mean,
            avg(known) OVER (PARTITION BY sku_id, dayofweek(date)) AS weekday_mean,
            regr_avgx(known, t) OVER sku AS mean_t,
            regr_slope(known, t) OVER sku AS slope
        FROM split_observations
        WINDOW sku AS (PARTITION BY sku_id)
    )
    WHERE held_out
),
rolling_forecasts AS (
    WITH
    spans AS (
        SELECT sku_id, min(t) AS first, max(t) AS last, (max(date) + INTERVAL 6 MONTH)::DATE - max(date) AS steps
        FROM observations
        GROUP BY sku_id
    ),
    origins AS (SELECT sku_id, steps, last, unnest(generate_series(last, first, -7)) AS origin FROM spans),
    weekday_forecasts AS (
        SELECT
            sku_id, steps, last, origin, weekday,
            coalesce(avg(units) FILTER (t % 7 = weekday), avg(units)) AS prediction
        FROM (SELECT *, unnest(generate_series(origin - 27, origin)) AS t FROM origins)
        JOIN observations USING (sku_id, t), range(7) AS weekdays(weekday)
        GROUP BY sku_id, steps, last, origin, weekday
    )
    SELECT *, origin + step AS t
    FROM (SELECT *, unnest(generate_series(7 - (origin - weekday) % 7, steps, 7)) AS step FROM weekday_forecasts)
),
current_plans AS (
    SELECT sku_id, plan_source, plan_date AS date, planned_units AS predicted
    FROM demand_plans
    WHERE isfinite(planned_units)
    QUALIFY row_number()
        OVER (PARTITION BY sku_id, plan_source, plan_date ORDER BY issued_at DESC, planned_units DESC) = 1
),
scored_plans AS (
    SELECT current_plans.*, t, units AS observed, (units - predicted) / nullif(units, 0) * 100 AS raw_pct_error
    FROM current_plans LEFT JOIN observations USING (sku_id, date)
),
order_events AS (SELECT DISTINCT * FROM order_feed WHERE ordered_at IS NOT NULL AND quantity > 0),
signatures AS (
    SELECT
        moment,
        floor(epoch(moment))::BIGINT AS index_num,
        year(moment) AS year,
        isoyear(moment) AS year_iso,
        if(month(moment) <= 6, 1, if(month(moment) > 6, 2, NULL)) AS half,
        quarter(moment) AS quarter,
        month(moment) AS month,
        month(moment) - 1 AS month_xts,
        monthname(moment) AS month_lbl,
        day(moment) AS day,
        hour(moment) AS hour,
        minute(moment) AS minute,
        second(moment) AS second,
        hour(moment) % 12 AS hour12,
        hour(moment) // 12 + 1 AS am_pm,
        dayofweek(moment) + 1 AS wday,
        dayofweek(moment) AS wday_xts,
        dayname(moment) AS wday_lbl,
        day(moment) AS mday,
        moment::DATE - date_trunc('quarter', moment)::DATE + 1 AS qday,
        dayofyear(moment) AS yday,
        (day(moment) + dayofweek(date_trunc('month', moment)) - 1) // 7 + 1 AS mweek,
        (dayofyear(moment) - 1) // 7 + 1 AS week,
        weekofyear(moment) AS week_iso,
        week % 2 AS week2,
        week % 3 AS week3,
        week % 4 AS week4,
        (day(moment) - 1) // 7 + 1 AS mday7
    FROM (
        SELECT ordered_at AS moment FROM order_feed
        UNION
        FROM generate_series(TIMESTAMP '2012-01-01', TIMESTAMP '2017-12-31', INTERVAL 1 DAY)
    )
),
waves AS (
    SELECT
        t,
        sin(2 * pi() * 1 * t / 365) AS sin_1, cos(2 * pi() * 1 * t / 365) AS cos_1,
        sin(2 * pi() * 2 * t / 365) AS sin_2, cos(2 * pi() * 2 * t / 365) AS cos_2,
        sin(2 * pi() * 3 * t / 365) AS sin_3, cos(2 * pi() * 3 * t / 365) AS cos_3,
        sin(2 * pi() * 4 * t / 365) AS sin_4, cos(2 * pi() * 4 * t / 365) AS cos_4,
        sin(2 * pi() * 5 * t / 365) AS sin_5, cos(2 * pi() * 5 * t / 365) AS cos_5
    FROM (SELECT DISTINCT t FROM split_panel)
)
