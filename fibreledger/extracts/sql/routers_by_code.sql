SELECT DISTINCT service_id_semantic, provisioning_code, provcode_id_router, router_model_id
FROM {{gmm_services}} JOIN brands USING (brand_ds)
WHERE brand_group = 'gmm'
