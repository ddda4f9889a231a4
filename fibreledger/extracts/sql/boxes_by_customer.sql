SELECT DISTINCT brand_ds, customer_id, service_id, phone_nm, deco_model
FROM {{qualifying_snapshots}}
LEFT JOIN {{box_candidates}} USING (brand_group, brand_ds, customer_id)
