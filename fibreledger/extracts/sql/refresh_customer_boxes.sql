SELECT customer_id, brand_ds, deco_model FROM {{box_candidates}} JOIN brands USING (brand_group, brand_ds)
