SELECT mes, grouping(territoryowner, footprint_owner, router_model_wifi_type)::INTEGER AS rolled_up,
       territoryowner, footprint_owner, router_model_wifi_type, count(*) AS services,
       count(DISTINCT (brand_ds, customer_id)) AS customers, sum(coalesce(monthly_fee, 0))::DECIMAL(19, 2) AS fee_total
FROM {{keyed_portfolio}}
GROUP BY mes, CUBE (territoryowner, footprint_owner, router_model_wifi_type)
