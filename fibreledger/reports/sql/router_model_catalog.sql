WITH readings AS (
    SELECT upper(router_model_id) AS model, router_model_alias, upper(router_model_wifi_type) AS wifi, provcode_id,
           data_day_dt,
           count(router_model_alias) OVER (PARTITION BY model, router_model_alias) AS alias_rows,
           count(wifi) OVER (PARTITION BY model, wifi) AS wifi_rows
    FROM routers_gmm
    WHERE router_model_id IS NOT NULL
)
SELECT model, first(router_model_alias ORDER BY alias_rows DESC, router_model_alias) AS model_alias,
       first(wifi ORDER BY wifi_rows DESC, wifi) AS wifi_type, count(*) AS readings,
       count(DISTINCT upper(provcode_id)) AS line_count, min(data_day_dt) AS first_day, max(data_day_dt) AS last_day
FROM readings
GROUP BY model
