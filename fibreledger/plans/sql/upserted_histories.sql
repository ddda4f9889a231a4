-- The rows in "loads", upserted in the order of load_number: a key keeps its first snapshot and its last enrichment.
WITH keyed AS (SELECT * FROM loads WHERE pk IS NOT NULL),
inserted AS (SELECT * FROM keyed QUALIFY load_number = min(load_number) OVER (PARTITION BY brand_group, pk, mes)),
updated AS (SELECT * FROM keyed QUALIFY load_number = max(load_number) OVER (PARTITION BY brand_group, pk, mes))
SELECT u.* EXCLUDE (load_number) REPLACE (
           i.fecha_datos AS fecha_datos, i.brand_ds AS brand_ds, i.customer_id AS customer_id,
           i.service_id AS service_id, i.phone_nm AS phone_nm, i.plan_id AS plan_id, i.monthly_fee AS monthly_fee,
           i.activation_dt AS activation_dt, i.remarks AS remarks, i.loaded_at AS loaded_at
       )
FROM updated u
JOIN inserted i ON i.brand_group = u.brand_group AND i.pk = u.pk AND i.mes = u.mes
UNION ALL
SELECT * EXCLUDE (load_number) FROM loads WHERE pk IS NULL
