-- Each group's history layout, and its row count once it is loaded.
SELECT brand_group,
       'fecha_datos,brand_ds,customer_id,service_id,phone_nm,daily,billing_type,service_type,plan_id,monthly_fee,'
       || 'activation_dt,remarks,loaded_at,mes,service_id_semantic,account_id_semantic,workorder_id,'
       || 'provisioning_code,remote_id,territoryowner,gescal37,footprint_owner,footprint_rank,router_model_id,'
       || 'router_model_alias,router_model_wifi_type,provcode_id_router,remote_id_router,deco_model,pk,'
       || 'device_type,device_type2' AS column_names,
       0::BIGINT AS rows_at_creation,
       count(mes) AS rows_at_end
FROM (SELECT DISTINCT brand_group FROM brands)
LEFT JOIN {{monthly_portfolios}} USING (brand_group)
GROUP BY brand_group
