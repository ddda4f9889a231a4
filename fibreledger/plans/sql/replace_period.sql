SELECT * EXCLUDE (brand_group) FROM {{previous_histories}} WHERE mes < DATE '2024-11-01'
UNION ALL
SELECT * FROM {{initial_load}} WHERE mes >= DATE '2024-11-01'
