SELECT DISTINCT date_trunc('month', data_day_dt)::DATE AS mes, r.* EXCLUDE (data_day_dt, loaded_at)
FROM routers_gmm r
JOIN run ON data_day_dt >= start_day
WHERE active_router_lg
