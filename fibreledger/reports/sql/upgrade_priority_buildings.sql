WITH buildings AS (
    SELECT p.territoryowner, left(p.gescal37, 17) AS building, count(*) AS services, count(o.pk) AS outdated,
           sum(coalesce(o.monthly_fee, 0))::DECIMAL(19, 2) AS outdated_fee
    FROM {{current_portfolio}} p
    LEFT JOIN {{outdated_router_services}} o ON o.pk = p.pk
    WHERE p.territoryowner IS NOT NULL AND length(p.gescal37) >= 17
    GROUP BY ALL
)
SELECT territoryowner,
       row_number() OVER (PARTITION BY territoryowner ORDER BY outdated DESC, outdated_fee DESC, building)::INTEGER
           AS priority,
       building, services, outdated, outdated_fee
FROM buildings
WHERE outdated > 0
QUALIFY priority <= 20
