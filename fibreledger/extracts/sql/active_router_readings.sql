SELECT * FROM routers_gmm WHERE active_router_lg
