(SELECT * FROM {{gmm_routers}} LIMIT 0)
UNION ALL BY NAME
SELECT * FROM {{krtv_routers}}
