SELECT DISTINCT brand_ds, customer_id, service_id, phone_nm, brand_ds || customer_id || service_id || phone_nm AS pk
FROM customer_base
