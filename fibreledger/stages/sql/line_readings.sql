SELECT feed, upper(provcode_id) AS line_code, data_day_dt AS day, model, brand_ds, customer_id
FROM (
    SELECT 'gmm' AS feed, router_model_id AS model, * FROM routers_gmm WHERE active_router_lg
    UNION ALL BY NAME
    SELECT 'krtv' AS feed, conexion_data.model AS model, * FROM routers_krtv
)
JOIN run ON data_day_dt >= start_day
WHERE provcode_id IS NOT NULL
