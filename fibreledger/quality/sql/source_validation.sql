WITH verdicts AS (
    SELECT 'customer_base' AS source_table,
           CASE WHEN fecha_datos IS NULL THEN 'missing_date' WHEN snapshot_day IS NULL THEN 'bad_date' END AS fault
    FROM {{dated_snapshots}}
    UNION ALL
    SELECT 'service_kpis',
           CASE WHEN period IS NULL THEN 'missing_date'
                WHEN NOT regexp_full_match(service_id, '[0-9]{1,18}') THEN 'bad_service_id'
                WHEN NOT regexp_full_match(account_id, '[0-9]{1,18}') THEN 'bad_account_id' END
    FROM service_kpis
    UNION ALL
    SELECT feed, CASE WHEN data_day_dt IS NULL THEN 'missing_date' WHEN provcode_id IS NULL THEN 'missing_code' END
    FROM (SELECT 'routers_gmm' AS feed, data_day_dt, provcode_id FROM routers_gmm
          UNION ALL
          SELECT 'routers_krtv', data_day_dt, provcode_id FROM routers_krtv)
    UNION ALL
    SELECT feed,
           CASE WHEN data_day_dt IS NULL THEN 'missing_date'
                WHEN customer_id IS NULL THEN 'missing_customer'
                WHEN model IS NULL THEN 'missing_model' END
    FROM (SELECT 'tv_gmm' AS feed, data_day_dt, customer_id, device_data.modelname AS model FROM tv_gmm
          UNION ALL
          SELECT 'tv_krtv', data_day_dt, customer_id, deco_model FROM tv_krtv)
)
SELECT source_table, coalesce(fault, 'ok') AS verdict, count(*) AS row_count,
       starts_with(verdict, 'bad_') AS blocks_load
FROM verdicts
GROUP BY source_table, fault
