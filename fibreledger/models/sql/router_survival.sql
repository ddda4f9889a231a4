WITH lines AS (
    SELECT feed, first_model AS model, min(day) FILTER (d.model <> first_model) AS swap_day,
           (coalesce(swap_day, max(day)) - min(day))::INTEGER AS duration_days
    FROM (SELECT *, arg_min(model, day) OVER (PARTITION BY feed, line_code) AS first_model FROM {{daily_models}}) d
    GROUP BY feed, line_code, first_model
),
steps AS (
    SELECT feed, model, duration_days,
           (SELECT count(*) FROM lines r
            WHERE r.feed = l.feed AND r.model = l.model AND r.duration_days >= l.duration_days) AS at_risk,
           count(*) AS swapped
    FROM lines l
    WHERE swap_day IS NOT NULL
    GROUP BY feed, model, duration_days
)
SELECT *, product(1 - swapped / at_risk) OVER (PARTITION BY feed, model ORDER BY duration_days) AS survival FROM steps
