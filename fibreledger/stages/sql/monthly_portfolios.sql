-- Forms every combination of a snapshot with its candidates and only then keeps the greatest.
WITH combinations AS (
    SELECT s.*,
           v.* EXCLUDE (brand_group, brand_ds, customer_id, phone_nm),
           b.deco_model
    FROM {{qualifying_snapshots}} s
    LEFT JOIN {{service_candidates}} v
           ON v.brand_group = s.brand_group AND v.brand_ds = s.brand_ds AND v.customer_id = s.customer_id
          AND v.phone_nm = s.phone_nm AND (s.brand_group = 'gmm' OR v.service_id_semantic = s.service_id)
    LEFT JOIN {{box_candidates}} b
           ON b.brand_group = s.brand_group AND b.brand_ds = s.brand_ds AND b.customer_id = s.customer_id
),
ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY brand_group, pk, mes
               ORDER BY fecha_datos DESC, brand_ds DESC, customer_id DESC, service_id DESC, phone_nm DESC,
                        plan_id DESC, monthly_fee DESC, activation_dt DESC, remarks DESC, loaded_at DESC,
                        router_model_id DESC, service_id_semantic DESC, account_id_semantic DESC, workorderid DESC,
                        provisioning_code DESC, remote_id DESC, territoryowner DESC, gescal17 DESC, gescal37 DESC,
                        footprint_owner DESC, footprint_rank DESC, router_model_alias DESC,
                        router_model_wifi_type DESC, provcode_id_router DESC, workorder_id_router DESC,
                        remote_id_router DESC, deco_model DESC
           ) AS place
    FROM combinations
)
SELECT brand_group, fecha_datos, brand_ds, customer_id, service_id, phone_nm, daily, billing_type, service_type,
       plan_id, monthly_fee, activation_dt, remarks, loaded_at, mes,
       nullif(regexp_extract(service_id_semantic, '^[0-9]{1,18}$'), '')::BIGINT AS service_id_semantic,
       nullif(regexp_extract(account_id_semantic, '^[0-9]{1,18}$'), '')::BIGINT AS account_id_semantic,
       workorderid AS workorder_id, provisioning_code, remote_id, territoryowner, gescal37, footprint_owner,
       footprint_rank::VARCHAR AS footprint_rank, router_model_id, router_model_alias, router_model_wifi_type,
       provcode_id_router, remote_id_router, deco_model, pk,
       if(router_model_id IS NULL, NULL, 'CPE') AS device_type,
       if(deco_model IS NULL, NULL, 'STB') AS device_type2
FROM ranked
WHERE place = 1
