SELECT feed, line_code, model AS current_model, max(day) AS last_day, lead(model) OVER w AS previous_model,
       lead(max(day)) OVER w AS previous_last_day, min(min(day)) OVER (PARTITION BY feed, line_code) AS first_day
FROM {{line_readings}}
WHERE model IS NOT NULL
GROUP BY feed, line_code, model
WINDOW w AS (PARTITION BY feed, line_code ORDER BY max(day) DESC, model DESC)
QUALIFY row_number() OVER w = 1
