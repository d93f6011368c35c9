WITH
slices AS (SELECT *, (SELECT max(date) FROM panel) AS last_day, unnest([1, 2, 3, 4]) AS slice_id FROM panel),
schemes AS (SELECT *, unnest(['expanding', 'sliding']) AS scheme FROM slices)
SELECT
    scheme, slice_id, warehouse, date,
    if(date > last_day - to_months(6 * slice_id), 'testing', 'training') AS side, daily_demand
FROM schemes
WHERE date <= last_day - to_months(6 * slice_id - 6)
    AND (scheme = 'expanding' OR date > last_day - to_months(6 * slice_id + 24))
