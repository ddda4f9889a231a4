SELECT DISTINCT s.* EXCLUDE (iua), router_model_id, r.provcode_id AS provcode_id_router, r.remote_id AS remote_id_router
FROM {{flat_services}} s
JOIN brands ON brands.brand_ds = s.brand_ds AND brand_group = 'krtv'
LEFT JOIN {{krtv_routers}} r ON upper(r.provcode_id) = upper(s.provisioning_code) AND upper(r.iua) = upper(s.iua)
