SELECT provcode_id, data_day_dt, date_trunc('month', data_day_dt)::DATE AS mes FROM routers_gmm
