SELECT DISTINCT date_trunc('month', data_day_dt)::DATE AS mes, brand_ds, customer_id, service_id, iua,
       conexion_data.model AS router_model_id, provcode_id, remoteid AS remote_id
FROM routers_krtv
JOIN run ON data_day_dt >= start_day
