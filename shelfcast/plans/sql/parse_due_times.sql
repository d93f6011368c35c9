WITH parsed AS (
    SELECT DISTINCT
        event_id,
        CASE
            WHEN regexp_full_match(due_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(due_text, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(due_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(due_text[:19], '%Y-%m-%dT%H:%M:%S')
            WHEN regexp_full_match(due_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]((0\d|1[0-7]):[0-5]\d|18:00)')
            THEN try_strptime(due_text[:19], '%Y-%m-%dT%H:%M:%S')
                - to_minutes(if(due_text[20] = '-', -1, 1) * (due_text[21:22]::INT * 60 + due_text[24:25]::INT))
            WHEN regexp_full_match(due_text, '\d\d\.\d\d\.\d{4} \d\d:\d\d')
                THEN try_strptime(due_text, '%d.%m.%Y %H:%M')
            WHEN regexp_full_match(due_text, '\d{4}/\d\d?/\d\d?') THEN try_strptime(due_text, '%Y/%m/%d')
        END AS due_at
    FROM order_feed
)
SELECT *, strftime(due_at, '%Y-%m-%dT%H:%M:%SZ') AS due_iso, strftime(due_at, '%A, %-d %B %Y') AS due_label FROM parsed
