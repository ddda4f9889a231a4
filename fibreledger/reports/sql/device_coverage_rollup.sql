SELECT mes, CASE grouping(brand_group, brand_ds) WHEN 0 THEN 'brand' WHEN 1 THEN 'group' ELSE 'total' END AS level,
       brand_group, brand_ds, count(*) AS services, count(DISTINCT (brand_ds, customer_id)) AS customers,
       count(provisioning_code) AS with_access,
       count(*) FILTER (device_type = 'CPE') AS with_router,
       count(*) FILTER (device_type2 = 'STB') AS with_box,
       count(*) FILTER (device_type = 'CPE' AND device_type2 = 'STB') AS with_both,
       with_router / services AS router_share
FROM {{keyed_portfolio}}
GROUP BY mes, ROLLUP (brand_group, brand_ds)
