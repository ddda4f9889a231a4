SELECT brand_ds, customer_id, count(*) AS broadband_services,
       sum(coalesce(monthly_fee, 0))::DECIMAL(19, 2) AS fee_total,
       list_sort(list_distinct(list(router_model_id))) AS router_models,
       (SELECT coalesce(list(b.deco_model ORDER BY b.deco_model), [])
        FROM {{box_candidates}} b
        WHERE b.brand_group = p.brand_group AND b.brand_ds = p.brand_ds
          AND b.customer_id = p.customer_id) AS box_models,
       (SELECT count(DISTINCT m.service_id)
        FROM {{dated_snapshots}} m JOIN run ON m.snapshot_day BETWEEN current_month AND end_day
        WHERE m.daily AND m.service_type = 'MOBILE' AND m.brand_ds = p.brand_ds
          AND m.customer_id = p.customer_id) AS mobile_services
FROM {{current_portfolio}} p
GROUP BY brand_group, brand_ds, customer_id
