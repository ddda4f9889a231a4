SELECT pk, mes, brand_ds, customer_id, service_id, phone_nm, max(fecha_datos) AS last_fecha_datos,
       count(*) OVER (PARTITION BY pk, mes) AS services_sharing,
       1 = row_number() OVER (PARTITION BY pk, mes ORDER BY max(fecha_datos) DESC, brand_ds DESC, customer_id DESC,
                                                            service_id DESC, phone_nm DESC) AS kept
FROM {{qualifying_snapshots}}
WHERE pk IS NOT NULL
GROUP BY pk, mes, brand_ds, customer_id, service_id, phone_nm
QUALIFY services_sharing > 1
