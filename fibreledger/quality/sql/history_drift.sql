WITH sides AS (
    SELECT side, brand_group, mes, pk,
           json_array(fecha_datos, brand_ds, customer_id, service_id, phone_nm, plan_id, monthly_fee, activation_dt,
                      remarks, epoch_us(loaded_at)) AS snapshot,
           json_array(service_id_semantic, account_id_semantic, workorder_id, provisioning_code, remote_id,
                      territoryowner, gescal37, footprint_owner, footprint_rank, router_model_id, router_model_alias,
                      router_model_wifi_type, provcode_id_router, remote_id_router, deco_model) AS enrichment
    FROM (SELECT 'stored' AS side, * FROM {{histories_after_daily_run}}
          UNION ALL
          SELECT 'fresh', * FROM {{monthly_portfolios}})
),
keys AS (
    SELECT brand_group, mes, pk, count(*) FILTER (side = 'stored') AS stored, count(*) FILTER (side = 'fresh') AS fresh,
           count(DISTINCT snapshot) AS snapshots, count(DISTINCT enrichment) AS enrichments
    FROM sides
    GROUP BY ALL
)
SELECT brand_group, mes, sum(stored)::BIGINT AS stored_rows, sum(fresh)::BIGINT AS fresh_rows,
       count(pk) FILTER (stored = 0) AS missing_rows,
       count(pk) FILTER (snapshots = 2) AS stale_snapshots,
       count(pk) FILTER (enrichments = 2) AS stale_enrichment,
       sum(if(pk IS NULL, stored - fresh, 0))::BIGINT AS surplus_null_keys
FROM keys
GROUP BY brand_group, mes
