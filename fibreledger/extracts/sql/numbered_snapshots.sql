SELECT brand_group, pk, mes, fecha_datos, brand_ds, customer_id, service_id, phone_nm,
       row_number() OVER (
           PARTITION BY brand_group, pk, mes
           ORDER BY fecha_datos DESC, brand_ds DESC, customer_id DESC, service_id DESC, phone_nm DESC
       ) AS row_number,
       count(*) OVER (PARTITION BY brand_group, pk, mes) AS group_rows
FROM {{qualifying_snapshots}}
GROUP BY brand_group, pk, mes, fecha_datos, brand_ds, customer_id, service_id, phone_nm
