SELECT 'gmm' AS brand_group, * FROM {{gmm_services}}
UNION ALL BY NAME
SELECT 'krtv' AS brand_group, * FROM {{krtv_services}}
