SELECT brand_ds, service_id, period, kpi <> 'churn' AS in_service, customer_id, fix_access.provisioning_code,
       fix_access.workorderid, fix_access.footprint_owner
FROM service_kpis
WHERE service_type = 'FIX' AND kpi IN ('adds', 'eop', 'churn') AND brand_ds IS NOT NULL AND service_id IS NOT NULL
  AND period IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY brand_ds, service_id
    ORDER BY period DESC, kpi = 'churn' DESC, kpi = 'eop' DESC, loaded_at DESC, customer_id DESC,
             fix_access.provisioning_code DESC, fix_access.workorderid DESC, fix_access.footprint_owner DESC)
