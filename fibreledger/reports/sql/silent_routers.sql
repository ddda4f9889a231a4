SELECT pk, p.brand_ds, p.customer_id, router_model_id, max(day) AS last_reading_day,
       min(snapshot_day - day)::INTEGER AS silent_days
FROM {{current_portfolio}} p
JOIN {{line_readings}} ON feed = brand_group AND line_code = upper(provcode_id_router) AND day <= snapshot_day
GROUP BY ALL
HAVING silent_days >= 21
