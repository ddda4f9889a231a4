WITH models AS (
    SELECT mes, brand_ds, router_model_id, count(*) AS services
    FROM {{keyed_portfolio}}
    WHERE router_model_id IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.services / sum(m.services) OVER (PARTITION BY m.mes, m.brand_ds) AS share,
       rank() OVER (PARTITION BY m.mes, m.brand_ds ORDER BY m.services DESC)::INTEGER AS model_rank,
       if(m.mes > (SELECT first_month FROM run), m.services - coalesce(p.services, 0), NULL) AS services_change
FROM models m
LEFT JOIN models p ON p.brand_ds = m.brand_ds AND p.router_model_id = m.router_model_id
                  AND p.mes + INTERVAL 1 MONTH = m.mes
