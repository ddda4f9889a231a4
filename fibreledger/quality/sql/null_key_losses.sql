WITH snapshots AS {{qualifying_snapshots}}
SELECT brand_ds, mes, count(*) AS null_key_rows,
       count(*) - count(customer_id) AS no_customer,
       count(*) - count(service_id) AS no_service,
       count(*) - count(phone_nm) AS no_phone,
       count(DISTINCT service_id) FILTER (has_key IS NULL) AS services_without_key
FROM snapshots
LEFT JOIN (SELECT DISTINCT brand_ds, mes, service_id, true AS has_key FROM snapshots WHERE pk IS NOT NULL)
    USING (brand_ds, mes, service_id)
WHERE pk IS NULL
GROUP BY brand_ds, mes
