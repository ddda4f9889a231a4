WITH boxes AS (
    SELECT brand_group, brand_ds, customer_id, count(*) AS models FROM {{box_candidates}} GROUP BY ALL
)
SELECT pk, mes, p.brand_ds, count(v.brand_group) AS service_rows,
       count(DISTINCT v.service_id_semantic) AS service_ids, count(DISTINCT v.router_model_id) AS router_models,
       coalesce(max(models), 0) AS box_models
FROM {{keyed_portfolio}} p
LEFT JOIN boxes USING (brand_group, brand_ds, customer_id)
LEFT JOIN {{service_candidates}} v
       ON v.brand_group = p.brand_group AND v.brand_ds = p.brand_ds AND v.customer_id = p.customer_id
      AND v.phone_nm = p.phone_nm AND (p.brand_group = 'gmm' OR v.service_id_semantic = p.service_id)
GROUP BY pk, mes, p.brand_ds
HAVING service_ids > 1 OR router_models > 1 OR box_models > 1
