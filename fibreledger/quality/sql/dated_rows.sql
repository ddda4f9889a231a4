-- Every row of every feed: its day, its arrival and, as JSON, everything else.
SELECT 'customer_base' AS source_table, snapshot_day AS data_day, loaded_at, brand_ds, customer_id,
       json_array(service_id, phone_nm, daily, billing_type, service_type, plan_id, monthly_fee, activation_dt,
                  remarks) AS details
FROM {{dated_snapshots}}
UNION ALL
SELECT 'service_kpis', period, loaded_at, brand_ds, customer_id,
       json_array(phone_nm, service_id, account_id, service_type, kpi, fix_access)
FROM service_kpis
UNION ALL
SELECT 'routers_gmm', data_day_dt, loaded_at, brand_ds, customer_id,
       json_array(identity_ds, router_model_id, router_model_alias, router_model_wifi_type, provcode_id, workorder_id,
                  remote_id, active_router_lg)
FROM routers_gmm
UNION ALL
SELECT 'routers_krtv', data_day_dt, loaded_at, brand_ds, customer_id,
       json_array(service_id, iua, conexion_data, provcode_id, remoteid)
FROM routers_krtv
UNION ALL
SELECT 'tv_gmm', data_day_dt, loaded_at, brand_ds, customer_id, json_array(device_data) FROM tv_gmm
UNION ALL
SELECT 'tv_krtv', data_day_dt, loaded_at, brand_ds, customer_id, json_array(deco_model) FROM tv_krtv
