SELECT pk, brand_ds, customer_id, service_id, territoryowner, gescal37, router_model_id,
       if(router_model_wifi_type IS NULL, 'catalog', 'reading') AS wifi_source, monthly_fee
FROM {{current_portfolio}}
LEFT JOIN {{router_model_catalog}} ON model = upper(router_model_id)
WHERE router_model_id IS NOT NULL AND coalesce(upper(router_model_wifi_type), wifi_type) = 'WIFI4'
