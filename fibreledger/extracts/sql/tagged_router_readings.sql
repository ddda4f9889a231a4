SELECT brand_ds, customer_id, router_model_id, if(router_model_id IS NULL, NULL, 'CPE') AS device_type FROM routers_gmm
