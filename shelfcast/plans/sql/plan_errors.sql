SELECT
    * EXCLUDE (t),
    round_even(raw_pct_error, 2) AS pct_error,
    CASE WHEN abs(pct_error) <= 5 THEN 'Passed' WHEN abs(pct_error) > 5 THEN 'Failed' END AS verdict
FROM scored_plans
