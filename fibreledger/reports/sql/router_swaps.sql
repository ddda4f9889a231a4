WITH days AS (
    SELECT *, lag(model) OVER w AS old_model, lag(day) OVER w AS previous_day, min(day) OVER w AS first_day
    FROM {{daily_models}}
    WINDOW w AS (PARTITION BY feed, line_code ORDER BY day)
)
SELECT feed, line_code, day AS swap_day, old_model, model AS new_model, previous_day,
       (day - coalesce(lag(day) OVER (PARTITION BY feed, line_code ORDER BY day), first_day))::INTEGER AS old_model_days
FROM days
WHERE model <> old_model
