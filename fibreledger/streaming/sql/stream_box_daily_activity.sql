SELECT feed, data_day_dt, brand_ds, deco_model, count(*) AS readings, count(DISTINCT customer_id) AS customers
FROM {{tv_readings}}
GROUP BY ALL
