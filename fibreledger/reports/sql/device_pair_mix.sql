SELECT brand_group, router_model_id, deco_model, count(*) AS services,
       count(DISTINCT (brand_ds, customer_id)) AS customers,
       services / sum(count(*)) OVER (PARTITION BY brand_group, router_model_id) AS box_share,
       box_share * sum(count(*)) OVER (PARTITION BY brand_group)
                 / sum(count(*)) OVER (PARTITION BY brand_group, deco_model) AS lift
FROM {{current_portfolio}}
WHERE router_model_id IS NOT NULL AND deco_model IS NOT NULL
GROUP BY brand_group, router_model_id, deco_model
