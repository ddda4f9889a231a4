-- The month and device model of every row of the eight stage tables.
SELECT 'gmm_routers' AS table_name, mes, router_model_id AS model FROM {{gmm_routers}}
UNION ALL SELECT 'krtv_routers', mes, router_model_id FROM {{krtv_routers}}
UNION ALL SELECT 'gmm_set_top_boxes', NULL, deco_model FROM {{gmm_set_top_boxes}}
UNION ALL SELECT 'krtv_set_top_boxes', NULL, deco_model FROM {{krtv_set_top_boxes}}
UNION ALL SELECT 'gmm_services', NULL, router_model_id FROM {{gmm_services}}
UNION ALL SELECT 'krtv_services', NULL, router_model_id FROM {{krtv_services}}
UNION ALL SELECT brand_group || '_monthly_portfolio', mes, router_model_id FROM {{monthly_portfolios}}
