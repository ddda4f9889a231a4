SELECT pk, mes, router_model_id, model AS model_as_of, day AS reading_day,
       router_model_id IS DISTINCT FROM model AS differs
FROM {{keyed_portfolio}}
LEFT JOIN {{daily_models}} ON feed = brand_group AND line_code = upper(provisioning_code) AND day <= snapshot_day
QUALIFY row_number() OVER (PARTITION BY pk, mes ORDER BY day DESC) = 1
