SELECT DISTINCT service_id_semantic, provisioning_code, provcode_id_router, router_model_id FROM {{krtv_services}}
