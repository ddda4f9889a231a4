SELECT DISTINCT s.* EXCLUDE (iua), router_model_id, router_model_alias, router_model_wifi_type,
       r.provcode_id AS provcode_id_router, r.workorder_id AS workorder_id_router, r.remote_id AS remote_id_router
FROM {{flat_services}} s
LEFT JOIN {{gmm_routers}} r ON upper(r.provcode_id) = upper(s.provisioning_code)
