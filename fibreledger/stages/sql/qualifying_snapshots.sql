SELECT s.*,
       brands.brand_group,
       date_trunc('month', snapshot_day)::DATE AS mes,
       s.brand_ds || customer_id || service_id || phone_nm AS pk
FROM {{dated_snapshots}} s
JOIN brands ON brands.brand_ds = s.brand_ds
JOIN run ON snapshot_day BETWEEN start_day AND end_day
WHERE daily AND billing_type = 'POSTPAID' AND service_type = 'BROADBAND'
