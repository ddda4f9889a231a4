WITH services AS (
    SELECT pk, brand_ds, customer_id, plan_id, activation_dt, monthly_fee, router_model_id,
           if(wifi_type IN ('WIFI4', 'WIFI5', 'WIFI6', 'WIFI7'), right(wifi_type, 1), NULL)::INTEGER AS generation,
           activation_dt >= start_day AS is_new
    FROM {{current_portfolio}}
    JOIN run ON plan_id IS NOT NULL AND activation_dt IS NOT NULL
    LEFT JOIN {{router_model_catalog}} ON model = upper(router_model_id)
),
newcomers AS (
    SELECT brand_ds, plan_id,
           list(monthly_fee ORDER BY monthly_fee) FILTER (monthly_fee > 0) AS fees,
           list(generation ORDER BY generation) FILTER (generation IS NOT NULL) AS generations
    FROM services
    WHERE is_new
    GROUP BY ALL
)
SELECT pk, brand_ds, customer_id, plan_id, activation_dt, monthly_fee, fees[(len(fees) + 1) // 2] AS newcomer_fee,
       router_model_id, generation, generations[(len(generations) + 1) // 2] AS newcomer_generation,
       coalesce(monthly_fee > newcomer_fee, false) AS pays_more,
       coalesce(generation < newcomer_generation, false) AS older_router
FROM services JOIN newcomers USING (brand_ds, plan_id)
WHERE NOT is_new AND (pays_more OR older_router)
