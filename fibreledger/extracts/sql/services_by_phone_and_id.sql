SELECT DISTINCT brand_ds, customer_id, service_id, phone_nm, service_id_semantic, provisioning_code
FROM {{qualifying_snapshots}}
LEFT JOIN (SELECT *, service_id_semantic AS service_id FROM {{krtv_services}})
    USING (brand_ds, customer_id, phone_nm, service_id)
WHERE brand_group = 'krtv'
