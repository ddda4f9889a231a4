SELECT * FROM {{gmm_monthly_portfolio}} WHERE mes < DATE '2024-10-01'
UNION ALL
(WITH brands AS (SELECT brand_group, if(brand_ds = 'DUNAVEL', 'DUNAVELL', brand_ds) AS brand_ds FROM brands)
 SELECT * FROM {{gmm_monthly_portfolio}} WHERE mes >= DATE '2024-10-01')
