WITH customers AS (
    SELECT brand_ds, bool_or(source_table LIKE 'routers%') AS router, bool_or(source_table LIKE 'tv%') AS tv
    FROM {{dated_rows}} JOIN run ON data_day BETWEEN start_day AND end_day
    WHERE brand_ds IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY brand_ds, customer_id
)
SELECT brand_ds, count(*) FILTER (router) AS router_customers, count(*) FILTER (tv) AS tv_customers,
       count(*) FILTER (router AND tv) AS both_customers
FROM customers
WHERE router OR tv
GROUP BY brand_ds
