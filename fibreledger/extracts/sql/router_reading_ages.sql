SELECT provcode_id, data_day_dt, end_day AS run_date, (end_day - data_day_dt)::INTEGER AS age_days FROM routers_gmm, run
