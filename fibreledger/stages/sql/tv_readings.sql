SELECT feed, data_day_dt, customer_id, brand_ds, deco_model
FROM (
    SELECT 'gmm' AS feed, device_data.modelname AS deco_model, * FROM tv_gmm
    UNION ALL BY NAME
    SELECT 'krtv' AS feed, * FROM tv_krtv
)
JOIN run ON data_day_dt BETWEEN start_day AND end_day
WHERE customer_id IS NOT NULL AND deco_model IS NOT NULL
