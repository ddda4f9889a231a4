WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT 'old' AS side, * FROM {{previous_histories}} UNION ALL SELECT 'new', * FROM {{daily_source}}))
    UNPIVOT INCLUDE NULLS (
        value FOR name IN (service_id_semantic, account_id_semantic, workorder_id, provisioning_code, remote_id,
                           territoryowner, gescal37, footprint_owner, footprint_rank, router_model_id,
                           router_model_alias, router_model_wifi_type, provcode_id_router, remote_id_router,
                           deco_model, device_type, device_type2))
),
compared AS (
    SELECT n.brand_group, n.pk, n.name, n.value, o.side IS NOT NULL AS is_stored,
           is_stored AND o.value IS DISTINCT FROM n.value AS differs
    FROM cells n
    LEFT JOIN cells o ON o.side = 'old' AND o.brand_group = n.brand_group AND o.pk = n.pk AND o.mes = n.mes
                     AND o.name = n.name
    WHERE n.side = 'new'
)
SELECT brand_group, pk,
       CASE WHEN NOT bool_or(is_stored) THEN 'insert'
            WHEN bool_or(differs) THEN 'update'
            ELSE 'unchanged' END AS action,
       coalesce(list(name ORDER BY name) FILTER (differs), []) AS changed_columns,
       count(*) FILTER (differs AND value IS NULL)::INTEGER AS erased_values
FROM compared
GROUP BY brand_group, pk
