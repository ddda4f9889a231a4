SELECT DISTINCT feed AS brand_group, customer_id, brand_ds, deco_model FROM {{tv_readings}}
