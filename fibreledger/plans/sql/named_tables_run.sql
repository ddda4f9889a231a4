WITH first_stages AS (
    WITH run AS (SELECT start_day, DATE '2024-12-07' AS end_day FROM run),
    deadline AS (SELECT epoch(DATE '2024-12-08') AS seconds),
    customer_base AS (SELECT * FROM customer_base WHERE epoch(loaded_at) < (FROM deadline)),
    service_kpis AS (SELECT * FROM service_kpis WHERE epoch(loaded_at) < (FROM deadline)),
    routers_gmm AS (SELECT * FROM routers_gmm WHERE epoch(loaded_at) < (FROM deadline)),
    routers_krtv AS (SELECT * FROM routers_krtv WHERE epoch(loaded_at) < (FROM deadline)),
    tv_gmm AS (SELECT * FROM tv_gmm WHERE epoch(loaded_at) < (FROM deadline)),
    tv_krtv AS (SELECT * FROM tv_krtv WHERE epoch(loaded_at) < (FROM deadline))
    SELECT * FROM {{staged_models}}
),
upserted AS {{histories_after_daily_run}},
histories AS (
    SELECT 'first_load' AS operation, brand_group, mes, router_model_id FROM {{previous_histories}}
    UNION ALL SELECT 'daily', brand_group, mes, router_model_id FROM upserted
    UNION ALL SELECT 'delete', brand_group, mes, router_model_id FROM upserted
              WHERE mes NOT BETWEEN DATE '2024-09-15' AND DATE '2024-11-01'
),
named_rows AS (
    SELECT 'first_load' AS operation, * FROM first_stages
    UNION ALL SELECT unnest(['daily', 'delete']), * FROM {{staged_models}}
    UNION ALL SELECT operation, unnest([brand_group || '_history', 'unified_history']), mes, router_model_id
              FROM histories
),
names AS (
    SELECT brand_group || unnest(['_routers', '_set_top_boxes', '_services', '_monthly_portfolio', '_history'])
           AS table_name
    FROM brands
    UNION SELECT 'unified_history'
)
SELECT operation, table_name, mes, count(named_rows.operation) AS row_count, count(model) AS model_rows
FROM (SELECT unnest(['first_load', 'daily', 'delete']) AS operation, table_name FROM names)
LEFT JOIN named_rows USING (operation, table_name)
GROUP BY ALL
