SELECT * FROM tv_gmm WHERE customer_id || device_data.modelname IS NOT NULL
