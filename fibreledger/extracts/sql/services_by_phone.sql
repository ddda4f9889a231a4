SELECT DISTINCT brand_ds, customer_id, service_id, phone_nm, service_id_semantic, provisioning_code
FROM {{qualifying_snapshots}}
LEFT JOIN {{gmm_services}} USING (brand_ds, customer_id, phone_nm)
WHERE brand_group = 'gmm'
