SELECT DISTINCT customer_id, brand_ds, deco_model FROM {{tv_readings}} WHERE feed = 'gmm'
