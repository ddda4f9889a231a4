-- Each feed gains one uncounted row of nulls, so that an empty feed still lists its columns.
WITH texts AS (
    SELECT 'customer_base' AS source_table, counted, column_name, value
    FROM (SELECT true AS counted, * FROM customer_base UNION ALL BY NAME SELECT false AS counted)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (brand_ds, customer_id, service_id, phone_nm, billing_type, service_type, remarks))
    UNION ALL
    SELECT 'service_kpis', counted, column_name, value
    FROM (SELECT true AS counted, * FROM service_kpis UNION ALL BY NAME SELECT false AS counted)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (brand_ds, customer_id, phone_nm, service_id, account_id, service_type, kpi))
    UNION ALL
    SELECT 'service_kpis', counted, 'fix_access.' || column_name, value
    FROM (SELECT true AS counted, unnest(fix_access) FROM service_kpis UNION ALL BY NAME SELECT false AS counted)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (workorderid, provisioning_code, remote_id, territoryowner, gescal17, gescal37,
                                  footprint_owner, iua))
    UNION ALL
    SELECT 'routers_gmm', counted, column_name, value
    FROM (SELECT true AS counted, * FROM routers_gmm UNION ALL BY NAME SELECT false AS counted)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (brand_ds, customer_id, identity_ds, router_model_id, router_model_alias,
                                  router_model_wifi_type, provcode_id, workorder_id, remote_id))
    UNION ALL
    SELECT 'routers_krtv', counted, column_name, value
    FROM (SELECT true AS counted, *, conexion_data.model AS "conexion_data.model" FROM routers_krtv
          UNION ALL BY NAME SELECT false AS counted)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (brand_ds, customer_id, service_id, iua, "conexion_data.model", provcode_id, remoteid))
    UNION ALL
    SELECT 'tv_gmm', counted, column_name, value
    FROM (SELECT true AS counted, *, device_data.modelname AS "device_data.modelname" FROM tv_gmm
          UNION ALL BY NAME SELECT false AS counted)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (customer_id, brand_ds, "device_data.modelname"))
    UNION ALL
    SELECT 'tv_krtv', counted, column_name, value
    FROM (SELECT true AS counted, * FROM tv_krtv UNION ALL BY NAME SELECT false AS counted)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (customer_id, brand_ds, deco_model))
)
SELECT source_table, column_name,
       count(*) FILTER (counted) AS row_count,
       count(*) FILTER (counted AND value IS NULL) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (starts_with(value, ' ') OR ends_with(value, ' ')) AS padded_count,
       count(DISTINCT value) AS distinct_values,
       count(DISTINCT upper(trim(value, ' '))) AS distinct_folded,
       max(length(value))::INTEGER AS max_length
FROM texts
GROUP BY ALL
